SELECT crawl_id, page_no, pos, name FROM cards WHERE contains(lower(name), 'laptop') AND contains(lower(name), 'ssd')
