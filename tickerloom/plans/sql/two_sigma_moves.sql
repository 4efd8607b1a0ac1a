-- Returns beyond twice the deviation of those before them.
SELECT asset, date, r AS rate_of_return, 2 * stddev_samp(r) OVER earlier AS threshold
FROM {parts/returns}
WINDOW earlier AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 30 AND abs(r) > threshold
