WITH filled AS (
    SELECT
        crawl_id,
        coalesce(lang, 'en-EN') AS lang,
        coalesce(country, 'United States') AS country,
        coalesce(time_zone, 'US/Eastern') AS time_zone,
        coalesce(category, 'PC Laptops & Netbooks') AS category,
        coalesce(ram, default_ram_sizes) AS ram,
        coalesce(price_order, 'Price + Shipping: lowest first') AS price_order,
        coalesce(new_table, false) AS new_table,
        coalesce(nullif(sheet_name, ''), 'Laptops') AS sheet_name
    FROM crawls, default_labels
)
SELECT
    filled.*,
    if(lang IN ('en-EN', 'ru-RU', 'de-DE'), [], ['lang'])
        || if(len(list_filter(ram, lambda size: list_contains(default_ram_sizes, size))) = len(ram), [], ['ram'])
        || if(
            price_order IN (
                'Price + Shipping: lowest first', 'Price + Shipping: highest first', 'Price: lowest first',
                'Price: highest first', 'Ending soonest', 'Newly listed'
            ),
            [],
            ['price_order']
        ) AS errors,
    len(errors) = 0 AS valid
FROM filled, default_labels
