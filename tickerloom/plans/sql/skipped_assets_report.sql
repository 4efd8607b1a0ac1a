-- Requested assets without a usable pull.
WITH pulls AS (
    SELECT 'coin' AS market, asset, pull_id, fetched_at, http_status, status = 'usable' AS usable
    FROM {parts/coin_pulls}
    UNION ALL
    SELECT 'stock', asset, pull_id, fetched_at, http_status, usable FROM {parts/stock_pulls}
), served AS (
    SELECT DISTINCT market, asset, true AS found FROM {parts/prices}
)
SELECT
    asset, market,
    count(pull_id) AS attempts,
    last(http_status ORDER BY fetched_at, pull_id) AS last_http_status,
    count(found) > 0 AS has_history
FROM assets LEFT JOIN pulls USING (asset, market) LEFT JOIN served USING (asset, market)
WHERE market IN ('coin', 'stock')
GROUP BY asset, market
HAVING count(*) FILTER (usable) = 0
