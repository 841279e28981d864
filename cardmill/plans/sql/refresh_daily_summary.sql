SELECT
    seen_at::DATE AS day,
    coalesce(condition, 'N/A') AS condition,
    count(*) AS n_cards,
    count(*) FILTER (saved_at::DATE > seen_at::DATE) AS n_late,
    count(dollar_price) AS n_priced,
    min(dollar_price) AS min_price,
    median(dollar_price::DOUBLE) AS median_price
FROM cards
GROUP BY ALL
