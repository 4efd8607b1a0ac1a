-- Candles of all distinct positive quotes.
SELECT
    asset, date, first(price ORDER BY unix_ms, row_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY unix_ms, row_id) AS close_price, count(*) AS quotes
FROM {parts/quotes}
WHERE price > 0
GROUP BY asset, date
