WITH split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        ) AS cells,
        CASE
            WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'bad_quoting'
            WHEN len(cells) <> 7 THEN 'wrong_width'
            WHEN cells[1] = 'Name' AND cells[2] = 'Price' THEN 'header'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', cells, NULL) AS good
    FROM sheet_lines
)
SELECT
    line_id, dataset_id, sheet_name, status, good[1] AS name, good[2] AS price, good[3] AS shipping_cost,
    good[4] AS condition, good[5] AS url, good[6] AS time_left, good[7] AS seller_name
FROM split
