SELECT
    cpu,
    ram,
    screen_size,
    row_number() OVER (PARTITION BY cpu, ram, screen_size ORDER BY total, item_no)::INTEGER AS rank,
    item_no,
    name,
    total
FROM offers, default_labels
WHERE list_contains(default_condition, condition)
    AND cpu IS NOT NULL AND ram IS NOT NULL AND screen_size IS NOT NULL AND total IS NOT NULL
QUALIFY rank <= 3
