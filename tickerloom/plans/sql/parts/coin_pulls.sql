-- Distinct coin pulls with their status.
WITH parsed AS (
    SELECT DISTINCT pull_id, asset, fetched_at, http_status, body, if(json_valid(body), body, NULL) AS doc
    FROM coin_payloads
), checked AS (
    SELECT
        *,
        list_bool_and([
            coalesce(regexp_full_match(
                regexp_replace(CAST(json_extract(doc, name) AS VARCHAR), 'null|-?\d[\d.eE+-]*', 'N', 'g'),
                '\[(,?\[(N(,N)?)?\])*\]'
            ), false)
            FOR name IN ['prices', 'market_caps', 'total_volumes']
        ]) AS all_points
    FROM parsed
)
SELECT
    pull_id, asset, fetched_at, http_status, doc,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN all_points THEN 'usable'
        ELSE 'bad_series'
    END AS status
FROM checked
