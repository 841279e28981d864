SELECT
    crawl_id,
    page_no,
    pos,
    seconds_left / 3600 AS hours_left,
    seen_at + to_seconds(seconds_left) AS ends_at,
    timezone(zones.name, timezone('UTC', ends_at)) AS ends_local
FROM cards
LEFT JOIN crawls USING (crawl_id)
LEFT JOIN pg_timezone_names() AS zones ON zones.name = coalesce(time_zone, 'US/Eastern')
WHERE time_left IS NOT NULL
