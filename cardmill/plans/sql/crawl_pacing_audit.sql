SELECT
    crawl_id,
    count(*) AS n_fetches,
    count(*) FILTER (gap < 2) AS n_hasty,
    median(gap) AS median_gap,
    max(in_minute) AS busiest_minute
FROM (
    SELECT
        crawl_id,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time)) / 1e6 AS gap,
        count(*) OVER (in_time RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS in_minute
    FROM listing_pages
    WINDOW in_time AS (PARTITION BY crawl_id ORDER BY fetched_at)
)
GROUP BY crawl_id
