SELECT * FROM newest_prices WHERE retail_price > 0
