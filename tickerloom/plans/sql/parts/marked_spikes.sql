-- Distinct coin quotes, and whether each is over ten times above or below both of its priced neighbours.
WITH priced AS (
    SELECT row_id, lag(price) OVER in_time AS earlier, lead(price) OVER in_time AS later
    FROM {parts/quotes}
    WHERE price > 0
    WINDOW in_time AS (PARTITION BY asset ORDER BY unix_ms, row_id)
)
SELECT
    row_id, asset, unix_ms, date, price,
    coalesce(price > 10 * earlier AND price > 10 * later OR earlier > 10 * price AND later > 10 * price, false) AS is_spike
FROM {parts/quotes} LEFT JOIN priced USING (row_id)
