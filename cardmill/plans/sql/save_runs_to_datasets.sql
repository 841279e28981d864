WITH runs AS (
    SELECT
        *,
        new_table IS TRUE OR nullif(dataset_id, '') IS NULL AS may_create,
        row_number() OVER (PARTITION BY account_id, may_create ORDER BY started_at, crawl_id) = 1 AS is_first
    FROM crawls
),
routed AS (
    SELECT
        *,
        last_value(if(new_table IS TRUE OR (may_create AND is_first), crawl_id, NULL) IGNORE NULLS)
            OVER (PARTITION BY account_id ORDER BY started_at, crawl_id) AS created_by
    FROM runs
)
SELECT
    crawl_id,
    account_id,
    created_by,
    if(created_by IS NULL, dataset_id, NULL) AS given_id,
    coalesce(nullif(sheet_name, ''), 'Laptops') AS sheet_name,
    (SELECT count(*) FROM listings_raw WHERE listings_raw.crawl_id = routed.crawl_id) AS n_rows
FROM routed
