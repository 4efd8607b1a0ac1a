-- A full recomputation, beside one from the rows loaded before the increment.
WITH old_days AS (
    SELECT * FROM {parts/quotes}
    WHERE loaded_at < TIMESTAMP '2023-12-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, row_id) = 1
), old_state AS (
    SELECT asset, max(price) AS old_ath_price, last(price ORDER BY date) AS old_price FROM old_days GROUP BY asset
)
SELECT
    asset, old_ath_price,
    round_even((1 - old_price / nullif(old_ath_price, 0)) * 1000, 0) / 1000 AS old_percent_drawdown,
    current_price, ath_price, percent_drawdown
FROM {ath_drawdown_page} LEFT JOIN old_state USING (asset)
