-- Daily prices and their change against the asset's preceding date.
SELECT *, (price - previous_price) / nullif(previous_price, 0) AS rate_of_return
FROM (SELECT *, lag(price) OVER (PARTITION BY asset ORDER BY date) AS previous_price FROM {parts/prices})
