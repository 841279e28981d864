-- Common table expressions that every statement may use.
default_labels AS (
    SELECT
        [4, 8, 12, 16, 20, 24, 32, 64, 128] AS default_ram_sizes,
        list_transform(default_ram_sizes, lambda size: size || ' GB') AS default_ram,
        ['13-13.9 in', '14-14.9 in', '15-15.9 in', '16-16.9 in'] AS default_screen_size,
        [
            'Intel Core i3 12th Gen.', 'Intel Core i3 13th Gen.',
            'Intel Core i5 11th Gen.', 'Intel Core i5 12th Gen.', 'Intel Core i5 13th Gen.',
            'Intel Core i7 11th Gen.', 'Intel Core i7 12th Gen.', 'Intel Core i7 13th Gen.',
            'Intel Core i9 10th Gen.', 'Intel Core i9 11th Gen.', 'Intel Core i9 12th Gen.', 'Intel Core i9 13th Gen.',
            'AMD Ryzen 5', 'AMD Ryzen 7', 'AMD Ryzen 9', 'AMD Ryzen 9 5000 Series', 'AMD Ryzen 9 7000 Series'
        ] AS default_cpu,
        [
            'New', 'Open box', 'Certified - Refurbished', 'Excellent - Refurbished', 'Very Good - Refurbished',
            'Good - Refurbished', 'Used'
        ] AS default_condition
),
typed_texts AS (
    SELECT
        *,
        nullif(regexp_extract(url, '/itm/([0-9]+)', 1), '') AS item_no,
        try_cast(
            regexp_extract(
                regexp_replace(price, '[$, ]', '', 'g'),
                '^[\s\v\x85\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\p{Z}]*$',
                1
            ) AS DECIMAL(18, 2)
        ) AS dollar_price,
        CASE
            WHEN contains(shipping_cost, 'Free shipping') THEN 0::DECIMAL(18, 2)
            WHEN regexp_matches(shipping_cost, '\+\$\d+\.\d\d shipping')
                AND NOT contains(shipping_cost, 'Free local pickup')
                THEN try_cast(regexp_extract(shipping_cost, '\$(\d+\.\d\d)', 1) AS DECIMAL(18, 2))
        END AS charge,
        (dollar_price::DECIMAL(19, 2) + charge)::DECIMAL(19, 2) AS total,
        list_sum(list_transform(
            regexp_extract_all(time_left, '\d+[dhms]'),
            lambda part: part[:-2]::DOUBLE * CASE part[-1] WHEN 'd' THEN 86400 WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END
        )) AS countdown,
        CASE WHEN countdown <= 1e9 THEN countdown::BIGINT END AS seconds_left,
        list_transform(
            regexp_extract_all(coalesce(name, ''), '[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*'), lambda word: lower(word)
        ) AS words
    FROM listing_texts
),
cards AS (
    SELECT DISTINCT * FROM typed_texts
),
described_cards AS (
    SELECT *
    FROM cards
    LEFT JOIN (SELECT DISTINCT * RENAME (saved_at AS described_at) FROM listing_attrs) USING (crawl_id, page_no, pos)
),
offers AS (
    SELECT *
    FROM described_cards
    WHERE item_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY seen_at DESC, crawl_id DESC, page_no DESC, pos DESC) = 1
),
title_tokens AS (
    SELECT
        title,
        token_no,
        token,
        CASE
            WHEN lexicon.tag IS NOT NULL THEN lexicon.tag
            WHEN regexp_full_match(token, '\p{N}+(\.\p{N}+)*') THEN 'NUM'
            WHEN NOT regexp_matches(token, '[\p{L}\p{N}]') THEN 'PUNCT'
            WHEN regexp_matches(token, '[\p{Lu}\p{N}]') THEN 'PROPN'
            ELSE 'NOUN'
        END AS tag
    FROM (
        SELECT title, generate_subscripts(tokens, 1)::INTEGER - 1 AS token_no, unnest(tokens) AS token
        FROM (
            SELECT DISTINCT
                name AS title,
                regexp_extract_all(name, '[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*|[^\s\v\x85\p{Z}\p{L}\p{N}]') AS tokens
            FROM listing_texts
        )
    )
    LEFT JOIN lexicon ON word = lower(token)
),
clean_titles AS (
    SELECT title, string_agg(token, ' ' ORDER BY token_no) AS clean_name
    FROM title_tokens
    WHERE tag IN ('PROPN', 'NUM', 'NOUN', 'ADJ')
    GROUP BY title
),
searches AS (
    SELECT *, regexp_extract_all(lower(coalesce(search_query, '')), '[^\s\v\x85\p{Z}]+') AS terms FROM crawls
),
flat_records AS (
    SELECT
        crawl_id,
        page_no,
        pos,
        if(name IS NULL, 'N/A', coalesce(list_aggregate(name, 'string_agg', ', '), '')) AS name,
        if(price IS NULL, 'N/A', coalesce(list_aggregate(price, 'string_agg', ', '), '')) AS price,
        if(shipping_cost IS NULL, 'N/A', coalesce(list_aggregate(shipping_cost, 'string_agg', ', '), '')) AS shipping_cost,
        if(condition IS NULL, 'N/A', coalesce(list_aggregate(condition, 'string_agg', ', '), '')) AS condition,
        url,
        if(time_left IS NULL, 'N/A', coalesce(list_aggregate(time_left, 'string_agg', ', '), '')) AS time_left,
        if(seller_name IS NULL, 'N/A', coalesce(list_aggregate(seller_name, 'string_agg', ', '), '')) AS seller_name
    FROM listings_raw
),
shipping_classes AS (
    SELECT
        *,
        CASE
            WHEN contains(shipping_cost, 'Free shipping') THEN 'Free'
            WHEN contains(shipping_cost, 'Free local pickup') THEN 'Local'
            WHEN regexp_matches(shipping_cost, '\+\$\p{Nd}+\.\p{Nd}{2} shipping')
                THEN regexp_extract(shipping_cost, '\$(\p{Nd}+\.\p{Nd}{2})', 1)
            WHEN shipping_cost IS NOT NULL THEN 'No shipping info'
        END AS shipping_class
    FROM listing_texts
)
