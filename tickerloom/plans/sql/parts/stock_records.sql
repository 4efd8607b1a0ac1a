-- Every record of every usable stock pull; pull_recency is 1 for a symbol's latest such pull.
WITH pulls AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY fetched_at DESC, pull_id DESC) AS pull_recency
    FROM {parts/stock_pulls}
    WHERE usable
), items AS (
    SELECT * EXCLUDE (records), unnest(records) AS item, generate_subscripts(records, 1) AS place FROM pulls
)
SELECT
    *,
    try_cast(regexp_extract(item ->> 'date', '^\d{4}-\d\d-\d\d') AS DATE) AS trade_date,
    [
        if(json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(field AS DOUBLE), NULL)
        FOR field IN json_extract(item, ['open', 'high', 'low', 'close', 'adjClose', 'volume'])
    ] AS numbers
FROM items
