SELECT * FROM price_list WHERE lower(rtrim(service_family, ' ')) = 'compute'
ORDER BY retail_price DESC NULLS LAST
