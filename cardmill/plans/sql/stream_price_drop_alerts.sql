SELECT
    item_no,
    max(dollar_price) AS peak_price,
    last(dollar_price ORDER BY seen_at, crawl_id, page_no, pos) AS current_price,
    max(seen_at) AS last_seen
FROM cards
WHERE item_no IS NOT NULL AND dollar_price > 0
GROUP BY item_no
HAVING current_price <= 0.9 * peak_price::DECIMAL(24, 2)
