SELECT crawl_id, page_no, pos, condition, ram, screen_size, cpu, dollar_price AS price
FROM described_cards, default_labels
WHERE described_at BETWEEN saved_at - INTERVAL 1 HOUR AND saved_at + INTERVAL 1 HOUR
    AND list_contains(default_condition, condition)
    AND list_contains(default_ram, ram)
    AND list_contains(default_screen_size, screen_size)
    AND list_contains(default_cpu, cpu)
