WITH pairs AS (
    SELECT
        crawl_id,
        lag(crawl_id) OVER (PARTITION BY account_id, search_query, country ORDER BY started_at, crawl_id) AS previous_id
    FROM crawls
    WHERE crawl_id IN (SELECT crawl_id FROM listing_texts)
    QUALIFY previous_id IS NOT NULL
),
prices AS (
    SELECT crawl_id AS seen_in, item_no, min(dollar_price) AS price FROM cards WHERE item_no IS NOT NULL GROUP BY ALL
)
SELECT
    crawl_id,
    item_no,
    previous_id,
    CASE WHEN earlier.seen_in IS NULL THEN 'new' WHEN later.seen_in IS NULL THEN 'gone' ELSE 'repriced' END AS change,
    earlier.price AS old_price,
    later.price AS new_price
FROM (SELECT * FROM pairs JOIN prices ON seen_in = previous_id) AS earlier
FULL JOIN (SELECT * FROM pairs JOIN prices ON seen_in = crawl_id) AS later USING (crawl_id, previous_id, item_no)
WHERE earlier.seen_in IS NULL OR later.seen_in IS NULL OR earlier.price <> later.price
