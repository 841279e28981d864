SELECT
    item_no,
    try_cast(regexp_extract(name, '(?i)(?:^|\D)(\d{1,4}) ?GB RAM', 1) AS INTEGER) AS title_ram_gb,
    try_cast(regexp_extract(name, '(?i)(?:^|\D)(\d{1,4}) ?[GT]B SSD', 1) AS INTEGER)
        * if(upper(regexp_extract(name, '(?i)(?:^|\D)\d{1,4} ?([GT])B SSD', 1)) = 'T', 1000, 1) AS title_ssd_gb,
    try_cast(regexp_extract(ram, '(?i)^[\s\v\x85\p{Z}]*(\d{1,4}) ?GB[\s\v\x85\p{Z}]*$', 1) AS INTEGER) AS facet_ram_gb,
    CASE
        WHEN title_ram_gb IS NULL THEN if(facet_ram_gb IS NULL, 'neither', 'facet_only')
        WHEN facet_ram_gb IS NULL THEN 'title_only'
        ELSE if(title_ram_gb = facet_ram_gb, 'agree', 'differ')
    END AS verdict
FROM offers
