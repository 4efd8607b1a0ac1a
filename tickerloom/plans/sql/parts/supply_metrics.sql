-- Supply and changes against the row directly before, on the first row of each coin and date.
WITH supplied AS (SELECT *, market_cap / nullif(price, 0) AS supply FROM {parts/quotes})
SELECT
    asset, date, price, market_cap, volume, supply,
    (supply - lag(supply) OVER by_time) / nullif(lag(supply) OVER by_time, 0) AS supply_24h_change,
    (volume - lag(volume) OVER by_time) / nullif(lag(volume) OVER by_time, 0) AS vol_24h_change
FROM supplied
WINDOW by_time AS (PARTITION BY asset ORDER BY unix_ms, row_id)
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, row_id) = 1
