-- The first bar of each symbol and date.
SELECT * FROM {parts/bars}
QUALIFY row_number() OVER (PARTITION BY asset, trade_date ORDER BY row_id) = 1
