SELECT * FROM flat_records
