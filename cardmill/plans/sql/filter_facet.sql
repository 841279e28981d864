SELECT DISTINCT crawl_id, page_no, pos, ram FROM listing_attrs, default_labels WHERE list_contains(default_ram, ram)
