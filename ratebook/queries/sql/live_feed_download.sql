SELECT * EXCLUDE (patience) FROM fetched_urls WHERE patience = 5
