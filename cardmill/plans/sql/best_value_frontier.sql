WITH kept AS (
    SELECT item_no, cpu, ram[:-4]::INTEGER AS ram_gb, condition, total, list_position(default_condition, condition) AS wear
    FROM offers, default_labels
    WHERE wear > 0 AND list_contains(default_cpu, cpu) AND list_contains(default_ram, ram) AND total IS NOT NULL
)
SELECT * EXCLUDE (wear)
FROM kept
WHERE NOT EXISTS (
    SELECT 1
    FROM kept AS other
    WHERE other.cpu = kept.cpu
        AND other.total <= kept.total AND other.ram_gb >= kept.ram_gb AND other.wear <= kept.wear
        AND (other.total < kept.total OR other.ram_gb > kept.ram_gb OR other.wear < kept.wear)
)
