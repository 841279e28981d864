SELECT crawl_id, page_no, pos, total, row_number() OVER (ORDER BY total NULLS LAST, crawl_id, page_no, pos) AS rank
FROM cards
