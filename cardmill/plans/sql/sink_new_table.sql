SELECT 'Laptops' AS sheet_name, * FROM flat_records
