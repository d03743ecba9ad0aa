SELECT * FROM landed_pulls
