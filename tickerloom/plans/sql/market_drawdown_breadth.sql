-- The coins' drawdowns summarised per date.
SELECT
    date, count(*) AS coins,
    count(*) FILTER (price = high) AS at_high,
    count(*) FILTER (level > 0.8) AS deep,
    median(level) AS median_drawdown
FROM {parts/running_drawdowns}
WHERE market = 'coin'
GROUP BY date
