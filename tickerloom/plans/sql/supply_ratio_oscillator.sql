-- The ratio's distance from the mean of its last 90 values.
SELECT
    date, supply_ratio,
    CASE WHEN count(*) OVER recent = 90 AND min(supply_ratio) OVER recent < max(supply_ratio) OVER recent
        THEN (supply_ratio - avg(supply_ratio) OVER recent) / stddev_samp(supply_ratio) OVER recent
    END AS oscillator
FROM {stablecoin_supply_ratio}
WHERE supply_ratio IS NOT NULL
WINDOW recent AS (ORDER BY date ROWS 89 PRECEDING)
