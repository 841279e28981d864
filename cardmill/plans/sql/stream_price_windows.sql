SELECT
    time_bucket(INTERVAL 6 HOURS, seen_at) - to_hours(hours_back) AS window_start,
    coalesce(condition, 'N/A') AS condition,
    count(*) AS n_cards,
    count(dollar_price) AS n_priced,
    min(dollar_price) AS min_price,
    avg(dollar_price) AS mean_price
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM cards)
WHERE saved_at <= seen_at + INTERVAL 24 HOURS
GROUP BY ALL
