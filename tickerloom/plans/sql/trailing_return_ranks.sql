-- The latest positive price against the one a lookback of rows earlier.
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date DESC) - 1 AS age FROM {parts/prices} WHERE price > 0
), gains AS (
    SELECT asset, lookback, latest.market, latest.date AS end_date,
        (latest.price - base.price) / base.price AS trailing_return
    FROM kept latest JOIN kept base USING (asset) JOIN {parts/lookbacks} ON lookback = base.age
    WHERE latest.age = 0
)
SELECT *, rank() OVER (PARTITION BY market, lookback ORDER BY trailing_return DESC) AS return_rank FROM gains
