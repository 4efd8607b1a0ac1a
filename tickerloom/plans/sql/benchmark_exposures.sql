-- Two-regressor least squares, from the three correlations.
WITH moments AS (
    SELECT
        own.asset, count(*) AS n, min(own.r) < max(own.r) AS moves,
        avg(own.r) AS mean_y, avg(a.r) AS mean_a, avg(b.r) AS mean_b,
        stddev(own.r) / stddev(a.r) AS scale_a, stddev(own.r) / stddev(b.r) AS scale_b,
        if(moves, corr(own.r, a.r), 0) AS ya, if(moves, corr(own.r, b.r), 0) AS yb,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) ^ 2 < 1 - 1e-12, corr(a.r, b.r), NULL) AS ab
    FROM {parts/returns} own JOIN {parts/returns} a USING (date) JOIN {parts/returns} b USING (date)
    WHERE a.asset = 'korvantis' AND b.asset = '^QZXV' AND own.asset NOT IN ('korvantis', '^QZXV')
    GROUP BY own.asset
    HAVING n >= 60
), slopes AS (
    SELECT *, (ya - yb * ab) / (1 - ab * ab) AS part_a, (yb - ya * ab) / (1 - ab * ab) AS part_b FROM moments
)
SELECT
    asset, n, mean_y - part_a * scale_a * mean_a - part_b * scale_b * mean_b AS alpha,
    part_a * scale_a AS beta_anchor, part_b * scale_b AS beta_index,
    if(moves, part_a * ya + part_b * yb, NULL) AS r_squared
FROM slopes
