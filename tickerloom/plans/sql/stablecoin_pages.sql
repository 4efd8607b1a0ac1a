-- Every stablecoin and the anchor on every anchor date.
WITH metrics AS (
    SELECT * FROM {parts/stablecoin_metrics}
), grid AS (
    SELECT unnest((SELECT list(date) FROM {parts/anchor_dates})) AS date, asset FROM metrics GROUP BY asset
)
SELECT * FROM grid LEFT JOIN metrics USING (date, asset)
