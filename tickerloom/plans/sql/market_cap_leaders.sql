-- The 20 largest coins of each date.
SELECT
    date, CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, asset) AS INT) AS cap_rank,
    asset, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY date) AS dominance
FROM {parts/coin_days}
WHERE market_cap > 0
QUALIFY cap_rank <= 20
