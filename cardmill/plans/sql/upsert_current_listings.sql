SELECT item_no, first_seen, seen_at AS last_seen, n_cards, name, condition, seller_name, dollar_price AS price, charge AS shipping_cost
FROM offers
JOIN (SELECT item_no, min(seen_at) AS first_seen, count(*) AS n_cards FROM cards GROUP BY item_no) USING (item_no)
