-- What each asset's file must hold after its latest usable pull, and the measures that follow from it.
WITH fields AS (
    SELECT asset, place, trade_date, field.key AS name,
        field.key NOT IN ('date', 'open', 'high', 'low', 'close', 'adjClose', 'volume')
            AND field.type != 'NULL' AND CAST(field.value AS VARCHAR) != '""' AS is_further_value
    FROM (SELECT * FROM {parts/stock_records} WHERE pull_recency = 1), json_each(item) AS field
), files AS (
    SELECT DISTINCT 'coin' AS market, asset, ['unix', 'price(usd)', 'market_cap(usd)', 'volume(usd)', 'utc'] AS names
    FROM {parts/coin_pulls}
    WHERE status = 'usable'
    UNION ALL
    SELECT 'stock', asset, list_distinct(list_append(list(name), 'date'))
    FROM (SELECT DISTINCT asset FROM {parts/stock_pulls} WHERE usable) LEFT JOIN fields USING (asset)
    GROUP BY asset
), further AS (
    SELECT asset, count(*) AS further_cells FROM fields WHERE is_further_value AND trade_date IS NOT NULL GROUP BY asset
), lines AS (
    SELECT
        asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, unix_ms AS place, price,
        2 + list_count([price, market_cap, volume]) AS cells
    FROM {coin_history_ingest}
    UNION ALL
    SELECT
        asset, trade_date, seq, close_price,
        1 + list_count([open_price, high_price, low_price, close_price, adj_close, volume])
    FROM {stock_history_ingest}
), sizes AS (
    SELECT asset, count(*) AS records, sum(cells) AS cells FROM lines GROUP BY asset
), days AS (
    SELECT *, lag(price) OVER (PARTITION BY asset ORDER BY date) AS previous, (price - previous) / nullif(previous, 0) AS r
    FROM (SELECT asset, date, first(price ORDER BY place) AS price FROM lines GROUP BY asset, date)
), levels AS (
    SELECT asset, last(price ORDER BY date) AS current_price, max(price) AS ath_price FROM days GROUP BY asset
), pairs AS (
    SELECT own.asset, own.r AS x, anchor.r AS y
    FROM days own JOIN days anchor USING (date)
    WHERE anchor.asset = 'korvantis' AND x IS NOT NULL AND y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.asset ORDER BY date DESC) <= 365
), correlations AS (
    SELECT asset, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation FROM pairs GROUP BY asset
)
SELECT
    'data/' || market || '_histories/' || market || '_history_24h_' || asset || '.csv' AS file_path,
    asset,
    array_to_string(list_sort(names), ',') AS field_names,
    coalesce(records, 0) AS row_count,
    CAST(coalesce(cells, 0) + coalesce(further_cells, 0) AS BIGINT) AS filled_cells,
    current_price,
    ath_price,
    round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown,
    if(asset = 'korvantis' AND records > 0, 1, correlation) AS anchor_correlation
FROM files
LEFT JOIN sizes USING (asset)
LEFT JOIN further USING (asset)
LEFT JOIN levels USING (asset)
LEFT JOIN correlations USING (asset)
WHERE asset != '' AND NOT contains(asset, '/')
