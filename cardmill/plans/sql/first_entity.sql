WITH hits AS (
    SELECT
        tagged_cards.*,
        unnest(['price', 'shipping cost', 'condition']) AS label,
        nullif(unnest([
            regexp_extract(text, '\$\p{Nd}+(\.\p{Nd}{2})?|\p{Nd}+[\s\v\x85\p{Z}]+000[\s\v\x85\p{Z}]+тенге'),
            regexp_extract(text, 'Free shipping|\+\$\p{Nd}+\.\p{Nd}{2} shipping|Free local pickup'),
            regexp_extract(text, array_to_string(default_condition, '|'))
        ]), '') AS entity
    FROM tagged_cards, default_labels
),
marked AS (
    SELECT
        *,
        list_filter(entities, lambda entry: entry.label = hits.label)[1] AS mark,
        CASE
            WHEN mark['first_char'] >= 0 AND mark['n_chars'] > 0
                AND mark['first_char']::BIGINT + mark['n_chars'] <= length(text)
                THEN substr(text, mark['first_char'] + 1, mark['n_chars'])
        END AS marked_text
    FROM hits
)
SELECT card_id, label, entity, if(entities IS NULL, NULL, entity IS NOT DISTINCT FROM marked_text) AS correct
FROM marked
