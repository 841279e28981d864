SELECT
    price_order,
    row_number() OVER (PARTITION BY price_order ORDER BY sort_value NULLS LAST, item_no) AS rank,
    item_no,
    dollar_price AS price,
    total,
    seconds_left,
    listed_at
FROM (
    SELECT
        *,
        unnest([
            'Price + Shipping: lowest first', 'Price + Shipping: highest first', 'Price: lowest first',
            'Price: highest first', 'Ending soonest', 'Newly listed'
        ]) AS price_order,
        unnest([total, -total, dollar_price, -dollar_price, seconds_left, -epoch_us(listed_at)]) AS sort_value
    FROM offers
)
QUALIFY rank <= 100
