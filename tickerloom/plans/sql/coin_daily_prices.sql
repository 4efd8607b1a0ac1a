-- Each date's first quote and its number of quotes.
SELECT asset, date, unix_ms, price, market_cap, volume, count(*) OVER (PARTITION BY asset, date) AS quotes
FROM {parts/quotes}
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, row_id) = 1
