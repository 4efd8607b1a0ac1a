-- Runs of prices on one side outside the peg band.
WITH sided AS (
    SELECT
        asset, date, price,
        CASE WHEN price < 0.99 THEN 'below' WHEN price > 1.01 THEN 'above' END AS side,
        row_number() OVER (PARTITION BY asset ORDER BY date DESC) AS recency
    FROM {parts/coin_days} JOIN assets USING (asset)
    WHERE kind = 'stablecoin' AND price > 0
), runs AS (
    SELECT *, recency + row_number() OVER (PARTITION BY asset, side ORDER BY date) AS run
    FROM sided
    WHERE side IS NOT NULL
)
SELECT
    asset, min(date) AS start_date, max(date) AS end_date, side, count(*) AS days_off_peg,
    if(side = 'below', min(price), max(price)) AS worst_price, min(recency) = 1 AS is_open
FROM runs
GROUP BY asset, side, run
