SELECT page_id, crawl_id, page_no, ship_to FROM listing_pages WHERE ship_to = 'United States'
