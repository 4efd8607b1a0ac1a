-- Runs of days on which a rule's level was above its threshold.
WITH firing AS (
    SELECT rule_id, date, next_date, level, place - row_number() OVER (PARTITION BY rule_id ORDER BY date) AS run
    FROM anomaly_rules JOIN {parts/running_drawdowns} USING (asset)
    WHERE market = 'coin' AND feed = 'drawdown' AND series_label = 'percent_drawdown'
        AND NOT is_standard_threshold AND level > threshold
)
SELECT
    rule_id, min(date) AS fired_on, last(next_date ORDER BY date) AS cleared_on,
    count(*) AS days_firing, max(level) AS peak_level
FROM firing
GROUP BY rule_id, run
