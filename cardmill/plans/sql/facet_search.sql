SELECT item_no, name, ram, screen_size, cpu, condition
FROM offers, default_labels
WHERE contains(lower(name), 'laptop')
    AND contains(lower(name), 'ssd')
    AND ram IN ('16 GB', '32 GB')
    AND list_contains(default_cpu, cpu)
    AND list_contains(default_condition, condition)
