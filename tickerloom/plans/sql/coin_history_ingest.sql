-- The timestamps that all three series of each coin's latest usable pull share.
WITH latest AS (
    SELECT pull_id FROM {parts/coin_pulls}
    WHERE status = 'usable'
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY fetched_at DESC, pull_id DESC) = 1
), points AS (
    SELECT * FROM {parts/coin_points} JOIN latest USING (pull_id) WHERE occurrence = 1
)
SELECT
    p.asset, unix_ms, p.amount AS price, m.amount AS market_cap, v.amount AS volume,
    strftime(epoch_ms(unix_ms), '%Y-%m-%d %H:%M:%S') AS utc_text, pull_id
FROM points p JOIN points m USING (pull_id, unix_ms) JOIN points v USING (pull_id, unix_ms)
WHERE p.name = 'prices' AND m.name = 'market_caps' AND v.name = 'total_volumes'
