SELECT crawl_id, page_no, pos, shipping_class FROM shipping_classes
