SELECT * FROM staged_checked WHERE is_valid
