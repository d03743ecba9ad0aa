SELECT currency_code, start_month, count(*) AS pair_count, min(rate) AS min_rate,
       median(rate) AS median_rate, max(rate) AS max_rate
FROM currency_pairs GROUP BY ALL
