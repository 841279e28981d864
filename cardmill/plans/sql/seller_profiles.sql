SELECT
    seller_name,
    count(*) AS n_cards,
    count(*) / sum(count(*)) OVER () AS card_share,
    count(DISTINCT item_no) AS n_items,
    median(dollar_price::DOUBLE) AS median_price,
    count(*) FILTER (charge = 0) / count(*) AS free_share,
    first(condition ORDER BY n_alike DESC, condition) FILTER (condition IS NOT NULL) AS top_condition
FROM (SELECT *, count(*) OVER (PARTITION BY seller_name, condition) AS n_alike FROM cards)
WHERE seller_name IS NOT NULL
GROUP BY seller_name
