SELECT
    regexp_replace(price, '[0-9]+', '9', 'g') AS shape,
    count(*) AS n_cards,
    count(*) FILTER (regexp_matches(price, '\$[0-9]')) AS n_matched,
    count(dollar_price) AS n_cleaned,
    count(*) FILTER (try_cast(regexp_extract(price, '\$(\d+(\.\d\d)?)', 1) AS DECIMAL(38, 2)) <> dollar_price) AS n_distorted,
    min(price) AS example
FROM cards
WHERE price IS NOT NULL
GROUP BY shape
