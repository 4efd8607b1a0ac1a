-- The recurrence folded over each row's whole past.
WITH pasts AS (
    SELECT asset, date, list(r * r) OVER (PARTITION BY asset ORDER BY date) AS squares FROM {parts/returns}
)
SELECT asset, date, sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM pasts
