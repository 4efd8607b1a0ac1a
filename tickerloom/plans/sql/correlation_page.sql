-- Every ordered pair of each list's members, over its latest shared dates.
WITH members AS (
    SELECT DISTINCT list_id, asset FROM watchlists WHERE asset IN (SELECT asset FROM {parts/prices})
), cells AS (
    SELECT list_id, a.asset AS asset_a, b.asset AS asset_b, unnest([7, 30, 90, 365]) AS lookback
    FROM members a JOIN members b USING (list_id)
), shared AS (
    SELECT asset_a, asset_b, a.r AS x, b.r AS y,
        row_number() OVER (PARTITION BY asset_a, asset_b ORDER BY a.date DESC) AS recency
    FROM (SELECT DISTINCT asset_a, asset_b FROM cells)
    JOIN {parts/returns} a ON a.asset = asset_a
    JOIN {parts/returns} b ON b.asset = asset_b AND b.date = a.date
), coefficients AS (
    SELECT asset_a, asset_b, lookback, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM shared JOIN {parts/lookbacks} ON recency <= lookback
    GROUP BY asset_a, asset_b, lookback
)
SELECT list_id, lookback, asset_a, asset_b, coalesce(n, 0) AS n, if(asset_a = asset_b, 1, r) AS correlation
FROM cells LEFT JOIN coefficients USING (asset_a, asset_b, lookback)
