-- The first quote of each coin and date.
SELECT * FROM {parts/quotes}
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, row_id) = 1
