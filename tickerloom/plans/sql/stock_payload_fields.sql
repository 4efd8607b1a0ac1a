-- The JSON types of every field of every record.
WITH records AS (
    SELECT asset, item, count(*) OVER (PARTITION BY asset) AS records FROM {parts/stock_records}
)
SELECT
    asset, field.key AS field_name,
    count(*) AS present,
    count(*) FILTER (field.type = 'NULL') AS null_values,
    count(*) FILTER (field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS numeric_values,
    max(records.records) - count(*) AS absent
FROM records, json_each(item) AS field
GROUP BY asset, field.key
