-- Loaded and pulled closes side by side.
WITH incoming AS (
    SELECT * FROM {stock_history_ingest}
    QUALIFY row_number() OVER (PARTITION BY asset, trade_date ORDER BY seq) = 1
)
SELECT
    asset, trade_date,
    if(incoming.seq IS NULL, loaded.close_price, incoming.close_price) AS close_price,
    loaded.close_price AS old_close,
    CASE
        WHEN loaded.row_id IS NULL THEN 'inserted'
        WHEN incoming.seq IS NULL THEN 'kept'
        WHEN incoming.close_price IS NOT DISTINCT FROM loaded.close_price THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM {parts/stock_days} loaded FULL JOIN incoming USING (asset, trade_date)
