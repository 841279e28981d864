SELECT
    (3 - grouping(cpu) - grouping(ram) - grouping(condition))::INTEGER AS level,
    coalesce(cpu, 'ALL') AS cpu,
    coalesce(ram, 'ALL') AS ram,
    coalesce(condition, 'ALL') AS condition,
    count(*) AS n_items,
    min(dollar_price) AS min_price,
    max(dollar_price) AS max_price,
    avg(dollar_price) AS mean_price,
    median(dollar_price::DOUBLE) AS median_price
FROM offers
WHERE dollar_price IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL AND condition IS NOT NULL
GROUP BY ROLLUP (offers.cpu, offers.ram, offers.condition)
HAVING n_items > 0
