-- The running high, the first date on which it stood, and the drawdown from it.
WITH highs AS (
    SELECT asset, date, price, max(price) OVER (PARTITION BY asset ORDER BY date) AS ath_price FROM {parts/prices}
)
SELECT
    *,
    min(date) FILTER (ath_price IS NOT NULL) OVER (PARTITION BY asset, ath_price) AS ath_date,
    round_even((1 - price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown
FROM highs
