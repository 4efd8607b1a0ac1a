-- The whole history as it stood after each run, and before the first, with every rule evaluated on it from scratch.
WITH runs AS (
    SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date FROM coin_payloads UNION ALL SELECT DATE '-infinity'
), chosen AS (
    SELECT run_date, asset, pull_id
    FROM runs JOIN {parts/coin_pulls} ON status = 'usable' AND CAST(fetched_at AS DATE) <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, asset ORDER BY fetched_at DESC, pull_id DESC) = 1
), pulled AS (
    SELECT pull_id, unix_ms, max(amount) FILTER (name = 'prices') AS price,
        max(amount) FILTER (name = 'market_caps') AS market_cap, max(amount) FILTER (name = 'total_volumes') AS volume
    FROM (SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM {parts/coin_points})
    WHERE occurrence = 1 AND unix_ms IS NOT NULL
    GROUP BY ALL HAVING count(*) = 3
), quotes AS (
    SELECT run_date, asset, unix_ms, 0 AS row_id, price, market_cap, volume FROM chosen JOIN pulled USING (pull_id)
    UNION ALL
    SELECT run_date, asset, unix_ms, row_id, price, market_cap, volume
    FROM (FROM runs, {parts/quotes}) ANTI JOIN chosen USING (run_date, asset)
), drawdowns AS (
    SELECT run_date, asset, last(price ORDER BY date) AS current_price, max(price) AS ath_price,
        round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown
    FROM (
        SELECT run_date, asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, first(price ORDER BY unix_ms, row_id) AS price
        FROM quotes GROUP BY ALL
    )
    GROUP BY run_date, asset
), series AS (
    SELECT run_date, 'drawdown' AS feed, asset,
        unnest(['current_price', 'ath_price', 'percent_drawdown']) AS series_label,
        unnest([[current_price], [ath_price], [percent_drawdown]]) AS levels
    FROM drawdowns
    UNION ALL
    SELECT run_date, 'history', asset, series_label, list(level ORDER BY unix_ms, row_id)
    FROM (
        SELECT *, unnest(['price', 'market_cap', 'volume']) AS series_label, unnest([price, market_cap, volume]) AS level
        FROM quotes
    )
    GROUP BY ALL
), across_coins AS (
    SELECT run_date, feed, series_label, flatten(list(levels)) AS all_levels FROM series WHERE feed = 'drawdown' GROUP BY ALL
), levelled AS (
    SELECT run_date, rule_id, is_standard_threshold, threshold AS given,
        CASE
            WHEN is_standard_threshold THEN list_stddev_samp(coalesce(all_levels, levels))
            WHEN feed = 'drawdown' THEN levels[1]
            WHEN row_index >= 0 THEN levels[CAST(row_index AS BIGINT) + 1]
            ELSE levels[coalesce(row_index, -1)]
        END AS current_level,
        coalesce(NOT is_standard_threshold AND current_level > given, false) AS triggered
    FROM (FROM runs, anomaly_rules)
    LEFT JOIN series USING (run_date, feed, asset, series_label)
    LEFT JOIN across_coins USING (run_date, feed, series_label)
)
SELECT run_date, rule_id, if(is_standard_threshold, 2 * current_level, given) AS threshold, current_level, triggered,
    CASE
        WHEN triggered = lag(triggered) OVER (PARTITION BY rule_id ORDER BY run_date) THEN 'none'
        WHEN triggered THEN 'raised'
        ELSE 'cleared'
    END AS alert_change
FROM levelled
QUALIFY isfinite(run_date)
