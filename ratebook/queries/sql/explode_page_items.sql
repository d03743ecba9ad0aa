SELECT * EXCLUDE (fetched_utc, chunk, problems) FROM landed_checked
