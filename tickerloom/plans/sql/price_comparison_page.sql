-- Every coin on every anchor date.
WITH days AS (
    SELECT * FROM {parts/coin_days}
), grid AS (
    SELECT asset, unnest((SELECT list(date) FROM {parts/anchor_dates})) AS date FROM days GROUP BY asset
)
SELECT date, asset, price FROM grid LEFT JOIN days USING (asset, date)
