-- The matrices of the main list as square sheets.
WITH listed AS (
    SELECT unnest(['korvantis', 'elduvium', '^QZXV', '^VRLT', 'BRLQ', 'KX-Q.ZNB', 'OQUSD']) AS asset,
        CAST(unnest(range(7)) AS INT) AS list_pos
), own AS (
    SELECT * FROM {parts/returns} JOIN listed USING (asset)
), shared AS (
    SELECT a.list_pos, b.list_pos AS other, a.r AS x, b.r AS y,
        row_number() OVER (PARTITION BY a.asset, b.asset ORDER BY date DESC) AS recency
    FROM own a JOIN own b USING (date)
    WHERE a.asset != b.asset
), cells AS (
    SELECT lookback, list_pos, other, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM shared JOIN {parts/lookbacks} ON recency <= lookback
    GROUP BY lookback, list_pos, other
    UNION ALL
    SELECT unnest([7, 30, 90, 365]), list_pos, list_pos, 1 FROM listed
)
SELECT
    lookback, asset, list_pos,
    max(r) FILTER (other = 0) AS korvantis,
    max(r) FILTER (other = 1) AS elduvium,
    max(r) FILTER (other = 2) AS qzxv,
    max(r) FILTER (other = 3) AS vrlt,
    max(r) FILTER (other = 4) AS brlq,
    max(r) FILTER (other = 5) AS kx_q_znb,
    max(r) FILTER (other = 6) AS oqusd
FROM cells JOIN listed USING (list_pos)
GROUP BY lookback, asset, list_pos
