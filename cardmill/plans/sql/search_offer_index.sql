WITH runs AS (
    SELECT
        crawl_id AS run_id,
        terms,
        list_transform(coalesce(ram, default_ram_sizes), lambda size: size || ' GB') AS rams,
        coalesce(screen_size, default_screen_size) AS screen_sizes,
        coalesce(cpu, default_cpu) AS cpus,
        coalesce(condition, default_condition) AS conditions
    FROM searches, default_labels
),
matches AS (
    SELECT run_id, item_no, total
    FROM runs, (SELECT *, lower(coalesce(name, '')) AS title FROM offers)
    WHERE (len(rams) = 0 OR list_contains(rams, ram))
        AND (len(screen_sizes) = 0 OR list_contains(screen_sizes, screen_size))
        AND (len(cpus) = 0 OR list_contains(cpus, cpu))
        AND (len(conditions) = 0 OR list_contains(conditions, condition))
        AND len(list_filter(terms, lambda term: contains(title, term))) = len(terms)
)
SELECT
    run_id AS crawl_id,
    count(item_no) AS n_items,
    min(total) AS min_total,
    first(item_no ORDER BY total, item_no) FILTER (total IS NOT NULL) AS cheapest_item
FROM runs
LEFT JOIN matches USING (run_id)
GROUP BY run_id
