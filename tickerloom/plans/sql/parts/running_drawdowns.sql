-- Positive prices with the high so far and the drawdown from it.
SELECT
    *,
    max(price) OVER by_date AS high,
    round_even((1 - price / max(price) OVER by_date) * 1000, 0) / 1000 AS level,
    row_number() OVER by_date AS place,
    lead(date) OVER by_date AS next_date
FROM {parts/prices}
WHERE price > 0
WINDOW by_date AS (PARTITION BY asset ORDER BY date)
