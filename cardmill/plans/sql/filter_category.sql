SELECT page_id, crawl_id, page_no, category_path
FROM listing_pages
WHERE list_contains(category_path, 'PC Laptops & Netbooks')
