-- The metrics of each coin's own latest date.
SELECT * FROM {parts/stablecoin_metrics} QUALIFY date = max(date) OVER (PARTITION BY asset)
