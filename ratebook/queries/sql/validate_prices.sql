SELECT page_id, item_pos, found[1] AS column_name, snapshot_id, currency_code, found[2] AS problem
FROM (SELECT *, unnest(problems) AS found FROM staged_checked)
