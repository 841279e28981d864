WITH stretches AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY item_no ORDER BY seen_at, crawl_id, page_no, pos)::BIGINT AS version_no
    FROM (
        SELECT
            *,
            dollar_price IS DISTINCT FROM
                lag(dollar_price) OVER (PARTITION BY item_no ORDER BY seen_at, crawl_id, page_no, pos) AS changed
        FROM cards
        WHERE item_no IS NOT NULL AND dollar_price IS NOT NULL
    )
)
SELECT
    item_no,
    version_no,
    dollar_price AS price,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY item_no ORDER BY version_no) AS valid_to,
    count(*) AS n_cards
FROM stretches
GROUP BY item_no, version_no, dollar_price
