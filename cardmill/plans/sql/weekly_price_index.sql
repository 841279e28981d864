WITH weekly AS (
    SELECT
        item_no,
        date_trunc('week', seen_at)::DATE AS week,
        last(dollar_price ORDER BY seen_at, crawl_id, page_no, pos)::DOUBLE AS price
    FROM cards
    WHERE item_no IS NOT NULL AND dollar_price > 0 AND time_left IS NULL
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(ratio, 1)) OVER (ORDER BY week) AS price_index
FROM (
    SELECT weekly.week, count(*) AS n_items, count(earlier.price) AS n_matched, geomean(weekly.price / earlier.price) AS ratio
    FROM weekly
    LEFT JOIN weekly AS earlier ON earlier.item_no = weekly.item_no AND earlier.week = weekly.week - 7
    GROUP BY weekly.week
)
