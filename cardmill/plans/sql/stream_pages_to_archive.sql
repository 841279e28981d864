SELECT page_id, crawl_id, page_no, ship_to, category_path
FROM listing_pages
WHERE ship_to = 'United States' AND list_contains(category_path, 'PC Laptops & Netbooks')
