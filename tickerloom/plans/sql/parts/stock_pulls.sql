-- Distinct stock pulls, their records and whether they are usable.
WITH parsed AS (
    SELECT DISTINCT
        pull_id, asset, fetched_at, http_status,
        json_extract(if(json_valid(body), body, NULL), '$.historical[*]') AS records
    FROM stock_payloads
)
SELECT *, coalesce(list_bool_and([json_type(item) = 'OBJECT' FOR item IN records]), false) AS usable
FROM parsed
