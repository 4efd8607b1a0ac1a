-- The number cells of all sheets of the main dashboard. Each sheet's lines and places only need to be in order.
WITH listed AS (
    SELECT page_name, asset, CAST(min(list_pos) AS BIGINT) AS place FROM page_assets GROUP BY ALL
), dated AS (
    SELECT *, unnest((SELECT list(date) FROM {parts/anchor_dates})) AS date FROM listed
), members AS (
    SELECT * FROM listed WHERE page_name = 'correlation' AND asset IN (SELECT asset FROM {parts/prices})
), own AS (
    SELECT * FROM {parts/returns} SEMI JOIN members USING (asset)
), shared AS (
    SELECT a.asset, b.asset AS other, a.r AS x, b.r AS y,
        row_number() OVER (PARTITION BY a.asset, b.asset ORDER BY date DESC) AS recency
    FROM own a JOIN own b USING (date)
), correlations AS (
    SELECT lookback, asset, other, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM shared JOIN {parts/lookbacks} ON recency <= lookback
    GROUP BY lookback, asset, other
), squares AS (
    SELECT unnest([7, 30, 90, 365]) AS lookback, a.asset, a.place, b.asset AS other, b.place AS other_place
    FROM members a JOIN members b USING (page_name)
), metrics AS (
    SELECT * FROM {parts/supply_metrics} JOIN listed USING (asset) WHERE page_name = 'stablecoins'
), wide AS (
    SELECT
        date,
        6 * place + unnest(range(6)) AS place,
        asset || unnest(['-price', '-mc', '-vol', '-supply', '-supply-24h-change', '-vol-24h-change']) AS title,
        unnest([price, market_cap, volume, supply, supply_24h_change, vol_24h_change]) AS level
    FROM dated LEFT JOIN metrics USING (page_name, asset, place, date)
    WHERE page_name = 'stablecoins' AND asset IN (SELECT asset FROM metrics)
), cells(sheet, line, place, row_label, column_name, cell_value) AS (
    SELECT 'drawdown', unnest(range(3)), place, unnest(['current_price (usd)', 'ath_price (usd)', 'percent_drawdown']),
        asset, unnest([current_price, ath_price, percent_drawdown])
    FROM listed LEFT JOIN {ath_drawdown_page} USING (asset)
    WHERE page_name = 'ath'
    UNION ALL
    SELECT 'comparison', epoch_ms(date), place, CAST(date AS VARCHAR), asset, price
    FROM dated LEFT JOIN {parts/coin_days} USING (asset, date)
    WHERE page_name = 'comparison'
    UNION ALL
    SELECT 'correlation-matrix-' || lookback || 'day', place, other_place, asset, other, if(asset = other, 1, r)
    FROM squares LEFT JOIN correlations USING (lookback, asset, other)
    UNION ALL
    SELECT 'summary', place, unnest(range(6)), asset,
        unnest(['price', 'mc', 'vol', 'supply', 'supply-24-change', 'vol-24h-change']),
        unnest([price, market_cap, volume, supply, supply_24h_change, vol_24h_change])
    FROM (SELECT * FROM metrics QUALIFY date = max(date) OVER (PARTITION BY asset))
    UNION ALL
    SELECT keyword || '-time-history', epoch_ms(date), place, CAST(date AS VARCHAR), title, level
    FROM wide JOIN unnest(['full', 'mc', 'price', 'vol', 'supply']) AS keywords(keyword)
        ON keyword = 'full' OR contains(title, keyword)
    UNION ALL
    SELECT 'anomaly-sheet', rule_id, unnest(range(2)), metric, unnest(['Threshold', 'Current Level']),
        unnest([threshold, current_level])
    FROM {anomaly_page}
)
SELECT
    sheet,
    dense_rank() OVER (PARTITION BY sheet ORDER BY line) - 1 AS row_no,
    CAST(dense_rank() OVER (PARTITION BY sheet ORDER BY place) - 1 AS INT) AS column_no,
    row_label, column_name, cell_value
FROM cells
