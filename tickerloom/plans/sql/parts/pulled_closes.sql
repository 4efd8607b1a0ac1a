-- Per usable stock pull and date, the close of the first record.
SELECT asset, fetched_at, pull_id, trade_date, numbers[4] AS close_price
FROM {parts/stock_records}
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pull_id, trade_date ORDER BY place) = 1
