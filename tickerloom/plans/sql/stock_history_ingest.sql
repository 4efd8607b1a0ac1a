-- The dated records of each symbol's latest usable pull, numbered oldest first.
SELECT
    asset,
    CAST(row_number() OVER (PARTITION BY asset ORDER BY trade_date, place) - 1 AS INT) AS seq,
    trade_date,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
    numbers[4] AS close_price, numbers[5] AS adj_close, numbers[6] AS volume,
    pull_id
FROM {parts/stock_records}
WHERE pull_recency = 1 AND trade_date IS NOT NULL
