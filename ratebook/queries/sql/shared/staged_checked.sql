WITH raw_items AS (FROM staged_raw)
{{item_checks}}
