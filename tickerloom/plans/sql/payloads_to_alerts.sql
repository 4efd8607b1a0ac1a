-- Drawdown rules evaluated on the pulled histories.
WITH days AS (
    SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, first(price ORDER BY unix_ms) AS price
    FROM {coin_history_ingest}
    GROUP BY ALL
), coins AS (
    SELECT asset, max(date) AS as_of, last(price ORDER BY date) AS latest, max(price) AS high FROM days GROUP BY asset
)
SELECT
    rule_id, metric, asset, as_of, threshold,
    CASE series_label
        WHEN 'current_price' THEN latest
        WHEN 'ath_price' THEN high
        WHEN 'percent_drawdown' THEN round_even((1 - latest / nullif(high, 0)) * 1000, 0) / 1000
    END AS current_level
FROM anomaly_rules JOIN coins USING (asset)
WHERE feed = 'drawdown' AND NOT is_standard_threshold AND current_level > threshold
