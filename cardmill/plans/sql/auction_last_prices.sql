SELECT
    item_no,
    count(*) OVER in_time AS n_cards,
    first_value(dollar_price) OVER in_time AS first_price,
    dollar_price AS last_price,
    last_price::DOUBLE / first_price::DOUBLE AS growth,
    seen_at + to_seconds(seconds_left) AS ends_at,
    seconds_left <= 86400 AS seen_near_end
FROM cards
WHERE item_no IS NOT NULL AND dollar_price > 0 AND seconds_left IS NOT NULL
WINDOW in_time AS (PARTITION BY item_no ORDER BY seen_at, crawl_id, page_no, pos)
QUALIFY n_cards = count(*) OVER (PARTITION BY item_no)
