-- Every asset against every benchmark, over their latest shared dates.
WITH known AS (
    SELECT DISTINCT asset FROM {parts/prices}
), marks AS (
    SELECT list(DISTINCT asset) AS names FROM page_assets JOIN known USING (asset) WHERE page_name = 'correlation'
), pairs AS (
    SELECT asset, unnest((SELECT names FROM marks)) AS benchmark FROM known
), shared AS (
    SELECT pairs.asset, benchmark, a.r AS x, b.r AS y,
        row_number() OVER (PARTITION BY pairs.asset, benchmark ORDER BY a.date DESC) AS recency,
        count(*) OVER (PARTITION BY pairs.asset, benchmark) AS dates
    FROM pairs
    JOIN {parts/returns} a ON a.asset = pairs.asset
    JOIN {parts/returns} b ON b.asset = benchmark AND b.date = a.date
), coefficients AS (
    SELECT asset, benchmark, dates, lookback, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM shared JOIN {parts/lookbacks} ON recency <= lookback
    GROUP BY asset, benchmark, dates, lookback
)
SELECT
    asset, benchmark, coalesce(max(dates), 0) AS shared_dates,
    max(r) FILTER (lookback = 7) AS corr_7,
    max(r) FILTER (lookback = 30) AS corr_30,
    max(r) FILTER (lookback = 90) AS corr_90,
    max(r) FILTER (lookback = 365) AS corr_365
FROM pairs LEFT JOIN coefficients USING (asset, benchmark)
WHERE asset != benchmark
GROUP BY asset, benchmark
