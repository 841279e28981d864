WITH sent AS (
    SELECT coalesce(country, 'United States') AS country, item_no, charge FROM cards JOIN crawls USING (crawl_id)
),
lowest AS (
    SELECT country, item_no, min(charge) AS charge FROM sent WHERE charge IS NOT NULL GROUP BY ALL
),
surcharges AS (
    SELECT lowest.country, count(*) AS n_compared, avg(lowest.charge - home.charge) AS mean_surcharge
    FROM lowest
    JOIN lowest AS home ON home.item_no = lowest.item_no AND home.country = 'United States'
    GROUP BY ALL
)
SELECT
    country,
    count(*) AS n_cards,
    count(*) FILTER (charge = 0) AS n_free,
    count(*) FILTER (charge IS NULL) AS n_unknown,
    avg(charge) FILTER (charge > 0) AS mean_paid,
    coalesce(n_compared, 0) AS n_compared,
    mean_surcharge
FROM sent
LEFT JOIN surcharges USING (country)
GROUP BY ALL
