SELECT
    search_query,
    count(item_no) AS n_items,
    min(dollar_price) AS min_price,
    first(item_no ORDER BY dollar_price, item_no) FILTER (dollar_price IS NOT NULL) AS cheapest_item
FROM (SELECT DISTINCT search_query, terms FROM searches WHERE search_query IS NOT NULL)
LEFT JOIN offers ON len(list_filter(terms, lambda term: contains(lower(name), term))) = len(terms)
GROUP BY search_query
