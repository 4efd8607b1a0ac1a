-- The stream ends where a full recomputation does.
SELECT * EXCLUDE (market) FROM {parts/drawdowns} WHERE market = 'coin'
