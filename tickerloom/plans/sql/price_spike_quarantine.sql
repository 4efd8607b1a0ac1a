-- Each coin's spikes, and its drawdown with and without them.
WITH marked AS (
    SELECT * FROM {parts/marked_spikes}
), days AS (
    SELECT * FROM marked, unnest([false, true]) AS versions(is_clean)
    WHERE NOT (is_clean AND is_spike)
    QUALIFY row_number() OVER (PARTITION BY is_clean, asset, date ORDER BY unix_ms, row_id) = 1
), levels AS (
    SELECT
        asset, is_clean, last(price ORDER BY date) AS current_price, max(price) AS ath_price,
        round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown
    FROM days
    GROUP BY asset, is_clean
), counts AS (
    SELECT asset, count(*) FILTER (is_spike) AS spikes, count(*) FILTER (NOT is_spike) AS clean_rows
    FROM marked
    GROUP BY asset
)
SELECT
    counts.*, raw.ath_price AS raw_ath_price, raw.percent_drawdown AS raw_percent_drawdown,
    clean.current_price, clean.ath_price, clean.percent_drawdown
FROM counts JOIN levels raw USING (asset) JOIN levels clean USING (asset)
WHERE clean.is_clean AND NOT raw.is_clean
