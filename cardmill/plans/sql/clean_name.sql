SELECT DISTINCT name AS title, coalesce(clean_name, 'N/A') AS clean_name
FROM listing_texts
LEFT JOIN clean_titles ON clean_titles.title = name
WHERE name IS NOT NULL
