SELECT * FROM snapshot_runs WHERE lower(rtrim(status, ' ')) = 'succeeded'
