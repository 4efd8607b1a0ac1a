-- Distinct stock bars; non-finite values are null.
SELECT DISTINCT
    row_id, asset, trade_date,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(adj_close), adj_close, NULL) AS adj_close,
    if(isfinite(volume), volume, NULL) AS volume
FROM stock_history
