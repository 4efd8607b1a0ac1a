-- Each close with the anchor's last quote in the 24 hours up to closing time.
SELECT bar.row_id, bar.asset, trade_date, unix_ms AS quote_unix_ms, close_price / price AS close_in_anchor
FROM {parts/bars} bar
JOIN {parts/quotes} anchor ON epoch_ms(unix_ms) BETWEEN trade_date - INTERVAL 3 HOUR AND trade_date + INTERVAL 21 HOUR
WHERE anchor.asset = 'korvantis' AND price > 0 AND close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bar.row_id ORDER BY unix_ms DESC, anchor.row_id DESC) = 1
