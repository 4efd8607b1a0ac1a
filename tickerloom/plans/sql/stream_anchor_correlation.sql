-- Each coin against the anchor, over their latest shared dates.
WITH grid AS (
    SELECT asset, unnest([7, 30, 90, 365]) AS lookback FROM coin_history WHERE asset != 'korvantis' GROUP BY asset
)
SELECT grid.asset, lookback, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM grid LEFT JOIN {parts/anchor_pairs} paired ON paired.asset = grid.asset AND recency <= lookback
GROUP BY grid.asset, lookback
