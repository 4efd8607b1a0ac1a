-- Each rule beside its whole series, from which its level is picked.
WITH page AS (
    SELECT asset, unnest(['current_price', 'ath_price', 'percent_drawdown']) AS series_label,
        unnest([current_price, ath_price, percent_drawdown]) AS level
    FROM {ath_drawdown_page}
), page_series AS (
    SELECT 'drawdown' AS feed, series_label, list(level) AS levels FROM page GROUP BY series_label
), history_series AS (
    SELECT 'history' AS feed, asset, series_label, list(level ORDER BY unix_ms, row_id) AS levels
    FROM (
        SELECT *, unnest(['price', 'market_cap', 'volume']) AS series_label,
            unnest([price, market_cap, volume]) AS level
        FROM {parts/quotes}
    )
    GROUP BY asset, series_label
), levelled AS (
    SELECT
        rules.*,
        CASE
            WHEN is_standard_threshold THEN list_stddev_samp(coalesce(page_series.levels, history_series.levels))
            WHEN feed = 'drawdown' THEN page.level
            WHEN row_index >= 0 THEN history_series.levels[CAST(row_index AS BIGINT) + 1]
            ELSE history_series.levels[coalesce(row_index, -1)]
        END AS current_level
    FROM anomaly_rules rules
    LEFT JOIN page USING (asset, series_label)
    LEFT JOIN page_series USING (feed, series_label)
    LEFT JOIN history_series USING (feed, asset, series_label)
)
SELECT
    rule_id, metric, if(is_standard_threshold, 2 * current_level, threshold) AS threshold, current_level, description,
    coalesce(NOT is_standard_threshold AND current_level > levelled.threshold, false) AS triggered
FROM levelled
