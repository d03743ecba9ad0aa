-- The winner of each key within each staged snapshot.
SELECT * FROM staged_valid
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, meter_id, effective_start_date, currency_code
    ORDER BY page_id DESC, chunk DESC, item_pos) = 1
