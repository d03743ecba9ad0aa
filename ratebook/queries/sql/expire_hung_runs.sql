SELECT * FROM runs_after_expiry
