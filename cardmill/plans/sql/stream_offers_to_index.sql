SELECT item_no, name, ram, screen_size, cpu, condition, total
FROM offers
WHERE ram IN ('16 GB', '32 GB')
