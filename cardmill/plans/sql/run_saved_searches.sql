WITH runs AS (
    SELECT
        crawl_id,
        terms,
        page_limit,
        coalesce(price_order, 'Price + Shipping: lowest first') AS sort_order,
        list_transform(coalesce(ram, default_ram_sizes), lambda size: size || ' GB') AS rams,
        coalesce(screen_size, default_screen_size) AS screen_sizes,
        coalesce(cpu, default_cpu) AS cpus,
        coalesce(condition, default_condition) AS conditions
    FROM searches, default_labels
)
SELECT
    crawl_id,
    page_no,
    pos,
    row_number() OVER (
        PARTITION BY crawl_id
        ORDER BY
            CASE sort_order
                WHEN 'Price + Shipping: lowest first' THEN total
                WHEN 'Price + Shipping: highest first' THEN -total
                WHEN 'Price: lowest first' THEN dollar_price
                WHEN 'Price: highest first' THEN -dollar_price
                WHEN 'Ending soonest' THEN seconds_left
            END NULLS LAST,
            if(sort_order = 'Newly listed', listed_at, NULL) DESC NULLS LAST,
            page_no,
            pos
    ) AS rank
FROM described_cards
JOIN runs USING (crawl_id)
WHERE (page_limit IS NULL OR page_no <= page_limit)
    AND len(list_filter(terms, lambda term: contains(lower(name), term))) = len(terms)
    AND (len(rams) = 0 OR list_contains(rams, ram))
    AND (len(screen_sizes) = 0 OR list_contains(screen_sizes, screen_size))
    AND (len(cpus) = 0 OR list_contains(cpus, cpu))
    AND (len(conditions) = 0 OR list_contains(conditions, condition))
    AND regexp_full_match(sort_order, 'Price( \+ Shipping)?: (lowest|highest) first|Ending soonest|Newly listed')
