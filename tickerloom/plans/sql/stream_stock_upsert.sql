-- Per symbol and date, the newest pull that holds it.
SELECT asset, trade_date, close_price, pull_id
FROM {parts/pulled_closes}
QUALIFY row_number() OVER (PARTITION BY asset, trade_date ORDER BY fetched_at DESC, pull_id DESC) = 1
