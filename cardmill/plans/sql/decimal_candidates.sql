SELECT source, id, regexp_extract_all(text, '\p{Nd}+\.\p{Nd}+') AS candidates
FROM (
    SELECT 'tagged_cards' AS source, card_id AS id, text FROM tagged_cards
    UNION ALL
    SELECT 'documents', doc_id, text FROM documents
)
