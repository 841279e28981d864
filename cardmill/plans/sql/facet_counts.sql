WITH checked AS (
    SELECT
        [condition, ram, screen_size, cpu] AS labels,
        [
            list_contains(default_condition, condition) IS TRUE,
            list_contains(default_ram, ram) IS TRUE,
            list_contains(default_screen_size, screen_size) IS TRUE,
            list_contains(default_cpu, cpu) IS TRUE
        ] AS passes
    FROM offers, default_labels
)
SELECT facet, value, count(*) AS n_items, count(*) FILTER (n_passed - selected::INTEGER = 3) AS n_available, selected
FROM (
    SELECT
        unnest(['condition', 'ram', 'screen_size', 'cpu']) AS facet,
        unnest(labels) AS value,
        unnest(passes) AS selected,
        list_sum(passes::INTEGER[]) AS n_passed
    FROM checked
)
WHERE value IS NOT NULL
GROUP BY facet, value, selected
