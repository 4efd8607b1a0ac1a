-- The returns that exist.
SELECT asset, date, market, rate_of_return AS r FROM {asset_daily_returns} WHERE rate_of_return IS NOT NULL
