-- Month-end supplies, each joined to the month before.
WITH months AS (
    SELECT asset, CAST(date_trunc('month', date) AS DATE) AS month_start,
        arg_max(market_cap / price, date) AS end_supply
    FROM {parts/coin_days} JOIN assets USING (asset)
    WHERE kind = 'stablecoin' AND price > 0 AND market_cap > 0
    GROUP BY ALL
)
SELECT
    later.*,
    later.end_supply - earlier.end_supply AS net_issuance,
    later.end_supply / sum(later.end_supply) OVER (PARTITION BY later.month_start) AS supply_share
FROM months later
LEFT JOIN months earlier ON earlier.asset = later.asset AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
