-- Correlations over sliding frames of shared dates.
SELECT
    asset, date,
    if(min(x) OVER short < max(x) OVER short AND min(y) OVER short < max(y) OVER short,
        corr(x, y) OVER short, NULL) AS corr_30,
    if(min(x) OVER long < max(x) OVER long AND min(y) OVER long < max(y) OVER long,
        corr(x, y) OVER long, NULL) AS corr_90
FROM {parts/anchor_pairs}
WINDOW short AS (PARTITION BY asset ORDER BY date ROWS 29 PRECEDING),
    long AS (PARTITION BY asset ORDER BY date ROWS 89 PRECEDING)
