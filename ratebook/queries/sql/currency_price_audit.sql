SELECT * EXCLUDE (start_month),
       median(rate) OVER (PARTITION BY currency_code, start_month) AS median_rate,
       rate / median_rate - 1 AS deviation
FROM currency_pairs QUALIFY round(abs(deviation), 6) > 0.05
