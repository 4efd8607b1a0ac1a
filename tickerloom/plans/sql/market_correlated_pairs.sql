-- Every pair compared directly.
WITH recent AS (SELECT * FROM {parts/recent_returns})
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n, corr(a.r, b.r) AS correlation
FROM recent a JOIN recent b ON a.date = b.date AND a.asset < b.asset
GROUP BY a.asset, b.asset
HAVING n >= 50 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND abs(correlation) >= 0.8
