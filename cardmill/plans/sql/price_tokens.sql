SELECT
    crawl_id,
    page_no,
    pos,
    coalesce(
        nullif(array_to_string(regexp_extract_all(price, '\$\p{Nd}+(\.\p{Nd}{2})?'), ', '), ''),
        nullif(array_to_string(regexp_extract_all(price, '\p{Nd}+[\s\v\x85\p{Z}]+000[\s\v\x85\p{Z}]+тенге'), ', '), ''),
        if(price IS NOT NULL, 'N/A', NULL)
    ) AS tokens
FROM listing_texts
