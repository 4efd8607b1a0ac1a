-- Correlations with the anchor's return some days earlier or later.
WITH grid AS (
    SELECT asset, CAST(unnest(generate_series(-3, 3)) AS INT) AS shift_days
    FROM {parts/prices}
    WHERE asset != 'korvantis'
    GROUP BY asset
), paired AS (
    SELECT own.asset, own.date - anchor.date AS shift_days, own.r AS x, anchor.r AS y
    FROM {parts/returns} own JOIN {parts/returns} anchor ON anchor.date BETWEEN own.date - 3 AND own.date + 3
    WHERE anchor.asset = 'korvantis'
)
SELECT asset, grid.shift_days, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM grid LEFT JOIN paired USING (asset, shift_days)
GROUP BY asset, grid.shift_days
