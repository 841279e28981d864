SELECT item_no, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_cards, min(dollar_price) AS min_price
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY item_no ORDER BY seen_at) AS spell_no
    FROM (
        SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY item_no ORDER BY seen_at) + INTERVAL 72 HOURS AS after_gap
        FROM cards
        WHERE item_no IS NOT NULL
    )
)
GROUP BY item_no, spell_no
