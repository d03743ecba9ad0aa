WITH raw_items AS (FROM landed_raw)
{{item_checks}}
