-- Every quote held against every rule on its coin.
WITH breaches AS (
    SELECT
        rule_id, date, unix_ms, row_id,
        CASE series_label
            WHEN 'price' THEN price WHEN 'market_cap' THEN market_cap WHEN 'volume' THEN volume
        END AS level
    FROM anomaly_rules JOIN {parts/quotes} USING (asset)
    WHERE feed = 'history' AND NOT is_standard_threshold AND row_index IS NULL AND level > threshold
)
SELECT
    rule_id, min(unix_ms) AS first_unix_ms, first(level ORDER BY unix_ms, row_id) AS first_level,
    max(level) AS peak_level, count(DISTINCT date) AS breach_dates
FROM breaches
GROUP BY rule_id
