-- Exported files read back as the distinct quotes.
SELECT asset, unix_ms, price, market_cap, volume, strftime(epoch_ms(unix_ms), '%Y-%m-%d %H:%M:%S') AS utc_text
FROM {parts/quotes}
