-- Mahalanobis distances, from standard scores and their correlation.
WITH points AS (
    SELECT asset, date, ln(price / lag(price) OVER by_date) AS x, ln(volume / lag(volume) OVER by_date) AS y
    FROM {parts/coin_days}
    WHERE price > 0 AND volume > 0
    WINDOW by_date AS (PARTITION BY asset ORDER BY date)
    QUALIFY x IS NOT NULL
), fits AS (
    SELECT asset, avg(x) AS mean_x, avg(y) AS mean_y, stddev(x) AS sd_x, stddev(y) AS sd_y, corr(x, y) AS r
    FROM points
    GROUP BY asset
    HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y) AND r * r <= 0.999
), scores AS (
    SELECT asset, date, r, (x - mean_x) / sd_x AS u, (y - mean_y) / sd_y AS v FROM points JOIN fits USING (asset)
)
SELECT asset, date, (u * u - 2 * r * u * v + v * v) / (1 - r * r) AS score, score > 13.8 AS is_unusual FROM scores
