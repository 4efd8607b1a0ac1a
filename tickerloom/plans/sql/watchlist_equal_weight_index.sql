-- The members' mean return, compounded.
WITH gains AS (
    SELECT asset, date, (price - lag(price) OVER by_date) / lag(price) OVER by_date AS r
    FROM {parts/prices}
    WHERE price > 0
    WINDOW by_date AS (PARTITION BY asset ORDER BY date)
)
SELECT
    list_id, date, count(*) AS members, avg(r) AS mean_return,
    100 * product(1 + avg(r)) OVER (PARTITION BY list_id ORDER BY date) AS index_value
FROM (SELECT DISTINCT list_id, asset FROM watchlists) JOIN gains USING (asset)
WHERE r IS NOT NULL
GROUP BY list_id, date
