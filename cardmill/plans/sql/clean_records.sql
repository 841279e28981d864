SELECT
    crawl_id, page_no, pos, coalesce(clean_name, 'N/A') AS name, dollar_price AS price, charge AS shipping_cost,
    condition, url, time_left, seller_name
FROM typed_texts
LEFT JOIN clean_titles ON title = typed_texts.name
