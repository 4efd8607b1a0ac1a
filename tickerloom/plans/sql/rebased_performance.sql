-- Both prices relative to the first date on which both are positive.
SELECT
    own.asset, date,
    first(date) OVER by_date AS base_date,
    100 * own.price / first(own.price) OVER by_date AS asset_index,
    100 * anchor.price / first(anchor.price) OVER by_date AS anchor_index
FROM {parts/prices} own JOIN {parts/coin_days} anchor USING (date)
WHERE anchor.asset = 'korvantis' AND own.price > 0 AND anchor.price > 0
WINDOW by_date AS (PARTITION BY own.asset ORDER BY date)
