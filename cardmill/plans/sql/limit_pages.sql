SELECT page_id, crawl_id, page_no, page_limit
FROM listing_pages
LEFT JOIN crawls USING (crawl_id)
WHERE page_limit IS NULL OR page_no <= page_limit
