-- Counts of repeats, restatements, late rows and unusable prices.
WITH marked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY asset, unix_ms) AS at_same_time,
        count(price) OVER (PARTITION BY asset, date) AS priced_that_day,
        row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, row_id) AS place
    FROM {parts/quotes}
), delivered AS (
    SELECT asset, count(*) AS raw_rows FROM coin_history GROUP BY asset
)
SELECT
    asset, raw_rows,
    count(*) AS distinct_rows,
    count(DISTINCT date) AS dates,
    count(DISTINCT unix_ms) FILTER (at_same_time > 1) AS restated_times,
    count(*) FILTER (price IS NULL) AS missing_prices,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(*) FILTER (loaded_at > epoch_ms(unix_ms) + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (place = 1 AND price IS NULL AND priced_that_day > 0) AS masked_dates
FROM marked JOIN delivered USING (asset)
GROUP BY asset, raw_rows
