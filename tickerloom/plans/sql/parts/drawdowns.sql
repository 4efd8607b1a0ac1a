-- The current drawdown of every coin and stock.
SELECT *, round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown
FROM (
    SELECT asset, market, max(date) AS as_of, last(price ORDER BY date) AS current_price, max(price) AS ath_price
    FROM {parts/prices}
    GROUP BY asset, market
)
