SELECT * FROM numbered_versions WHERE meter_id = '7a1c90e4-5b07-4e11-9d3f-62c8b0d4a5ef'
ORDER BY effective_start_date DESC
