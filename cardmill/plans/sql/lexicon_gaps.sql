SELECT
    lower(token) AS word,
    count(DISTINCT item_no) AS n_items,
    count(*) AS n_uses,
    row_number() OVER (ORDER BY n_items DESC, word) AS rank
FROM offers
JOIN title_tokens ON title = name
WHERE regexp_full_match(token, '\p{L}+') AND lower(token) NOT IN (SELECT lexicon.word FROM lexicon)
GROUP BY word
