SELECT currency_code, page_url, whole.page_no, coalesce(hasty.requests, 0) AS first_requests,
       if(hasty.item_count IS NULL, whole.requests, 0) AS second_requests,
       CASE WHEN hasty.item_count IS NOT NULL THEN TIMESTAMP '2027-02-01 09:00:00'
            WHEN whole.item_count IS NOT NULL THEN TIMESTAMP '2027-02-01 10:00:00'
       END AS fetched_utc,
       whole.item_count, whole.body_bytes, whole.run_status
FROM (FROM fetched_urls WHERE patience = 5) whole
LEFT JOIN (FROM fetched_urls WHERE patience = 2) hasty USING (currency_code, page_url)
