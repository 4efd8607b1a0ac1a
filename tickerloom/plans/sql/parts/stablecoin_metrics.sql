-- The supply metrics of the anchor and the stablecoins.
SELECT * FROM {parts/supply_metrics}
WHERE asset = 'korvantis' OR asset IN (SELECT asset FROM assets WHERE kind = 'stablecoin')
