-- Statistics of each coin's three raw series.
WITH levels AS (
    SELECT *, unnest(['price', 'market_cap', 'volume']) AS series_label, unnest([price, market_cap, volume]) AS level
    FROM {parts/quotes}
)
SELECT
    asset, series_label, count(level) AS n, avg(level) AS mean_value,
    CASE WHEN min(level) < max(level) THEN stddev_samp(level) WHEN n > 1 THEN 0 END AS sigma,
    2 * sigma AS threshold,
    last(level ORDER BY unix_ms, row_id) AS latest_value
FROM levels
GROUP BY asset, series_label
