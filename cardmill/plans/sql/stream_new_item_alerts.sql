SELECT account_id, item_no, crawl_id, seen_at, name
FROM cards
JOIN searches USING (crawl_id)
WHERE item_no IS NOT NULL AND len(list_filter(terms, lambda term: contains(lower(name), term))) = len(terms)
QUALIFY row_number() OVER (PARTITION BY account_id, item_no ORDER BY seen_at, crawl_id, page_no, pos) = 1
