SELECT page_id, crawl_id, page_no, ship_to
FROM listing_pages
JOIN crawls USING (crawl_id)
WHERE ship_to = coalesce(country, 'United States')
