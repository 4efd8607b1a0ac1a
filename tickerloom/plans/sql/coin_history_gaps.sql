-- Every calendar date that a coin lacks, grouped into runs.
WITH priced AS (
    SELECT DISTINCT asset, date FROM {parts/quotes} WHERE price IS NOT NULL
), spans AS (
    SELECT asset, min(date) AS first_date, (SELECT max(date) FROM {parts/quotes}) AS end_date
    FROM priced
    GROUP BY asset
), calendar AS (
    SELECT asset, end_date, first_date + CAST(unnest(generate_series(end_date - first_date)) AS INT) AS date FROM spans
), lacking AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY asset ORDER BY date) AS INT) AS run
    FROM calendar ANTI JOIN priced USING (asset, date)
)
SELECT
    asset, min(date) AS gap_start, max(date) AS gap_end,
    CAST(count(*) AS INT) AS missing_days, bool_or(date = end_date) AS is_stale
FROM lacking
GROUP BY asset, run
