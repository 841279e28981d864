WITH amounts AS (
    SELECT
        crawl_id,
        page_no,
        pos,
        seen_at::DATE AS day,
        regexp_replace(price, '[\s\v\x85\p{Z}]', '', 'g') AS compact,
        CASE
            WHEN regexp_full_match(compact, '\$\d[\d,]*(\.\d+)?(to\$\d[\d,]*(\.\d+)?)?') THEN 'USD'
            WHEN regexp_full_match(compact, '\d+тенге') THEN 'KZT'
            WHEN regexp_full_match(compact, 'EUR\d[\d.]*,\d\d') THEN 'EUR'
        END AS currency,
        CASE
            WHEN currency = 'EUR' THEN compact[4:].replace('.', '').replace(',', '.')
            WHEN currency IS NOT NULL THEN regexp_extract(compact, '[\d,.]+').replace(',', '')
        END::DOUBLE AS amount
    FROM cards
)
SELECT
    crawl_id, page_no, pos, amounts.currency, amount,
    if(amounts.currency = 'USD', amount, amount / per_usd::DOUBLE) AS dollars
FROM amounts
ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE per_usd > 0) AS rates
    ON amounts.currency = rates.currency AND day >= rate_date
