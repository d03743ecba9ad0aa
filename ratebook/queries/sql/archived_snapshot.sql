SELECT * FROM listed_offers WHERE snapshot_id = '202604'
