-- Prices that differ between consecutive usable pulls.
WITH steps AS (
    SELECT pull_id, lag(pull_id) OVER (PARTITION BY asset ORDER BY fetched_at, pull_id) AS previous_pull_id
    FROM {parts/coin_pulls}
    WHERE status = 'usable'
), prices AS (
    SELECT * FROM {parts/coin_points} WHERE name = 'prices' AND occurrence = 1
)
SELECT
    steps.pull_id, later.unix_ms, later.asset, previous_pull_id,
    earlier.amount AS old_price, later.amount AS new_price
FROM steps
JOIN prices later ON later.pull_id = steps.pull_id
JOIN prices earlier ON earlier.pull_id = previous_pull_id AND earlier.unix_ms = later.unix_ms
WHERE earlier.amount IS DISTINCT FROM later.amount
