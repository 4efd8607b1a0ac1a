-- Supply and the two changes for every coin.
SELECT * EXCLUDE (price, market_cap, volume) FROM {parts/supply_metrics}
