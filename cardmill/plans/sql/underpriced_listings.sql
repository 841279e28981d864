SELECT
    item_no, dollar_price AS price, n_peers, exact_median::DOUBLE AS peer_median,
    1 - dollar_price::DOUBLE / peer_median AS discount
FROM (
    SELECT *, count(*) OVER peers AS n_peers, median(dollar_price::DECIMAL(24, 3)) OVER peers AS exact_median
    FROM offers
    WHERE dollar_price > 0 AND cpu IS NOT NULL AND ram IS NOT NULL AND condition IS NOT NULL
    WINDOW peers AS (PARTITION BY cpu, ram, condition)
)
WHERE n_peers >= 3 AND dollar_price < 0.7 * exact_median
