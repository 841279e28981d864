WITH items AS (
    SELECT crawl_id, item_no, count(*) AS n_cards, count(DISTINCT page_no) AS n_pages FROM cards GROUP BY ALL
)
SELECT
    crawl_id,
    (SELECT count(*) FROM listing_texts WHERE listing_texts.crawl_id = items.crawl_id) AS n_rows,
    sum(items.n_cards)::BIGINT AS n_cards,
    sum(if(item_no IS NULL, items.n_cards, 0))::BIGINT AS n_unlinked,
    count(item_no) AS n_items,
    count(item_no) FILTER (items.n_cards > 1) AS n_repeated,
    count(item_no) FILTER (n_pages > 1) AS n_across_pages
FROM items
GROUP BY crawl_id
