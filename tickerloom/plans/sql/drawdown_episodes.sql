-- Runs of prices below the running high, each with the row before it as its peak.
WITH kept AS (
    SELECT * FROM {parts/running_drawdowns}
), below AS (
    SELECT *, place - row_number() OVER (PARTITION BY asset ORDER BY date) AS run FROM kept WHERE price < high
), runs AS (
    SELECT
        asset, min(place) - 1 AS place, min(price) AS trough_price,
        first(date ORDER BY price, date) AS trough_date, last(next_date ORDER BY date) AS recovery_date
    FROM below
    GROUP BY asset, run
)
SELECT
    asset, date AS peak_date, price AS peak_price, trough_date, trough_price,
    (price - trough_price) / price AS depth, recovery_date
FROM runs JOIN kept USING (asset, place)
