WITH nodes AS (
    SELECT DISTINCT unnest(list_transform(category_path, lambda name, level: category_path[:level])) AS category_path
    FROM listing_pages
),
tree AS (
    SELECT
        category_path,
        row_number() OVER (
            ORDER BY list_transform(category_path, lambda name: {'is_named': name IS NOT NULL, 'name': name})
        ) AS category_no
    FROM nodes
)
SELECT page_id, crawl_id, page_no, tree.category_path, category_no
FROM listing_pages
JOIN tree ON listing_pages.category_path IS NOT DISTINCT FROM tree.category_path
WHERE list_contains(tree.category_path, 'PC Laptops & Netbooks')
