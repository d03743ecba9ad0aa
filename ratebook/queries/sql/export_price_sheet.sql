SELECT meter_id, service_name, product_name, sku_name, arm_region_name, unit_of_measure,
       max(if(currency_code = 'USD', retail_price, NULL)) OVER meter AS price_usd,
       max(if(currency_code = 'EUR', retail_price, NULL)) OVER meter AS price_eur,
       max(if(currency_code = 'GBP', retail_price, NULL)) OVER meter AS price_gbp,
       max(if(currency_code = 'CHF', retail_price, NULL)) OVER meter AS price_chf,
       max(if(currency_code = 'AUD', retail_price, NULL)) OVER meter AS price_aud,
       max(if(currency_code = 'JPY', retail_price, NULL)) OVER meter AS price_jpy
FROM newest_prices
WINDOW meter AS (PARTITION BY meter_id)
QUALIFY row_number() OVER (meter ORDER BY effective_start_date DESC, currency_code) = 1
