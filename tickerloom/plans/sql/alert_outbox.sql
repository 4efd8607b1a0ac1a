-- Triggered rules by cleaned recipient.
WITH addressed AS (
    SELECT DISTINCT rule_id, lower(trim(unnest(recipients), ' ')) AS recipient FROM anomaly_rules
)
SELECT
    recipient, rule_id,
    CAST(row_number() OVER (PARTITION BY recipient ORDER BY rule_id) AS INT) AS line_no,
    CAST(count(*) OVER (PARTITION BY recipient) AS INT) AS line_count,
    metric, threshold, current_level
FROM addressed JOIN {anomaly_page} USING (rule_id)
WHERE triggered AND recipient != ''
