-- The anchor's market cap over that of the other stablecoins.
WITH basket AS (
    SELECT date, sum(market_cap) AS total, count(market_cap) AS coins
    FROM {parts/coin_days} JOIN assets USING (asset)
    WHERE kind = 'stablecoin' AND asset != 'korvantis'
    GROUP BY date
)
SELECT
    date, market_cap AS anchor_market_cap, coalesce(total, 0) AS stablecoin_market_cap,
    coalesce(coins, 0) AS basket_coins, market_cap / nullif(total, 0) AS supply_ratio
FROM {parts/coin_days} LEFT JOIN basket USING (date)
WHERE asset = 'korvantis'
