SELECT name, price, shipping_cost, condition, coalesce(url, '') AS url, time_left, seller_name
FROM (SELECT * FROM flat_records UNION ALL SELECT * FROM flat_records)
