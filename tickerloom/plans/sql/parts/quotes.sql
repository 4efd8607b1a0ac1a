-- Distinct coin quotes with their UTC date; non-finite values are null.
SELECT DISTINCT
    row_id, asset, unix_ms, loaded_at,
    CAST(epoch_ms(unix_ms) AS DATE) AS date,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(market_cap), market_cap, NULL) AS market_cap,
    if(isfinite(volume), volume, NULL) AS volume
FROM coin_history
