SELECT * EXCLUDE (fetched_utc, chunk, problems, is_valid) FROM staged_valid
