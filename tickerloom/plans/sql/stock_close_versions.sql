-- A version starts wherever a pull's close differs from the last earlier pull's.
WITH starts AS (
    SELECT * FROM {parts/pulled_closes}
    WINDOW pulls AS (PARTITION BY asset, trade_date ORDER BY fetched_at, pull_id)
    QUALIFY row_number() OVER pulls = 1 OR close_price IS DISTINCT FROM lag(close_price) OVER pulls
)
SELECT
    asset, trade_date, CAST(row_number() OVER pulls AS INT) AS version_no, close_price,
    pull_id AS from_pull_id, lead(pull_id) OVER pulls AS to_pull_id
FROM starts
WINDOW pulls AS (PARTITION BY asset, trade_date ORDER BY fetched_at, pull_id)
