SELECT crawl_id, page_no, pos, shipping_class, numbers[1] AS from_text, numbers[2] AS from_class
FROM (
    SELECT
        *,
        list_transform([shipping_cost, shipping_class], lambda text: CASE
            WHEN regexp_matches(lower(text), 'free|бесплатная') THEN 0::DECIMAL(18, 2)
            ELSE try_cast(
                regexp_extract(
                    replace(text, '$', '').replace(',', ''),
                    '^[\s\v\x85\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\p{Z}]*$',
                    1
                ) AS DECIMAL(18, 2)
            )
        END) AS numbers
    FROM shipping_classes
)
