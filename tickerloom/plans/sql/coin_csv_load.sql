-- The lines of coin files that have five fields, an integer first and a time last.
WITH split AS (
    SELECT
        regexp_extract(file_path, '^data/coin_histories/coin_history_24h_([^/]+)\.csv$', 1) AS asset,
        string_split(line, ',') AS fields
    FROM {parts/file_lines}
    WHERE line_no > 1
), typed AS (
    SELECT
        asset,
        try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS unix_ms,
        [
            if(regexp_full_match(field, '[\d.eE+-]+') AND isfinite(try_cast(field AS DOUBLE)),
                try_cast(field AS DOUBLE), NULL)
            FOR field IN fields
        ] AS numbers,
        try_strptime(regexp_extract(fields[5], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS quoted_at
    FROM split
    WHERE asset != '' AND len(fields) = 5
)
SELECT
    asset, unix_ms, numbers[2] AS price, numbers[3] AS market_cap, numbers[4] AS volume,
    CAST(quoted_at AS DATE) AS date
FROM typed
WHERE unix_ms IS NOT NULL AND quoted_at IS NOT NULL
