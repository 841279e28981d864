SELECT crawl_id, page_no, pos, seen_at, name, price, url FROM cards
