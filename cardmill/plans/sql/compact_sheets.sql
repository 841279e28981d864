SELECT
    min(line_id) AS line_id,
    dataset_id,
    sheet_name,
    row_number() OVER (PARTITION BY dataset_id, sheet_name ORDER BY min(line_id)) AS row_no,
    line,
    count(*) AS n_copies
FROM sheet_lines
WHERE line <> ''
GROUP BY dataset_id, sheet_name, line
