WITH shown AS (
    UNPIVOT (SELECT item_no, ram, screen_size, cpu, condition FROM described_cards)
    ON ram, screen_size, cpu, condition INTO NAME facet VALUE label
),
standards AS (
    SELECT facet, unnest(labels) AS standard
    FROM (
        UNPIVOT default_labels
        ON default_ram AS ram, default_screen_size AS screen_size, default_cpu AS cpu, default_condition AS condition
        INTO NAME facet VALUE labels
    )
),
spelt AS (
    SELECT labels.facet, label, n_cards, standard
    FROM (SELECT facet, label, count(*) AS n_cards FROM shown GROUP BY ALL) AS labels
    LEFT JOIN standards ON labels.facet = standards.facet
        AND regexp_replace(regexp_replace(lower(label), '[\s\v\x85\p{Z}]', '', 'g'), '\.$', '')
            = regexp_replace(replace(lower(standard), ' ', ''), '\.$', '')
),
witnesses AS (
    SELECT DISTINCT facet, own.label, item_no, standard
    FROM (SELECT DISTINCT * FROM shown) AS own
    JOIN (SELECT DISTINCT facet, item_no, standard FROM shown JOIN spelt USING (facet, label)) USING (facet, item_no)
    WHERE standard IS NOT NULL
),
votes AS (
    SELECT facet, label, standard AS voted
    FROM (SELECT facet, label, standard, count(*) AS n_votes FROM witnesses GROUP BY ALL)
    JOIN (SELECT facet, label, count(DISTINCT item_no) AS n_items FROM witnesses GROUP BY ALL) USING (facet, label)
    WHERE 2 * n_votes > n_items
    QUALIFY row_number() OVER (PARTITION BY facet, label ORDER BY n_votes DESC, standard) = 1
)
SELECT
    facet,
    label,
    n_cards,
    coalesce(spelt.standard, voted) AS standard,
    CASE
        WHEN spelt.standard = label THEN 'exact'
        WHEN spelt.standard IS NOT NULL THEN 'spelling'
        WHEN voted IS NOT NULL THEN 'items'
        ELSE 'none'
    END AS basis
FROM spelt
LEFT JOIN votes USING (facet, label)
