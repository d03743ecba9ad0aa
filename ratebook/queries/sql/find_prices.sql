SELECT * FROM retail_prices
