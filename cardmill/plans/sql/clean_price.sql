SELECT crawl_id, page_no, pos, dollar_price AS price FROM typed_texts
