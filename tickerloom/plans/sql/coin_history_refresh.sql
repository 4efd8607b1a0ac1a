-- Pulled histories, plus the loaded quotes of coins without a usable pull.
SELECT asset, unix_ms, price, market_cap, volume, pull_id FROM {coin_history_ingest}
UNION ALL
SELECT asset, unix_ms, price, market_cap, volume, NULL
FROM {parts/quotes}
WHERE asset NOT IN (SELECT asset FROM {parts/coin_pulls} WHERE status = 'usable')
QUALIFY row_number() OVER (PARTITION BY asset, unix_ms ORDER BY row_id) = 1
