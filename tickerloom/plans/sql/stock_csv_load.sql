-- Date and close of the lines of stock files, found by the names in each file's header.
WITH split AS (
    SELECT
        regexp_extract(file_path, '^data/stock_histories/stock_history_24h_([^/]+)\.csv$', 1) AS asset,
        line_no,
        [
            regexp_replace(field[2:], '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || line, ',("[^"]*"?|[^,"])*')
        ] AS fields
    FROM {parts/file_lines}
), picked AS (
    SELECT
        asset, body.line_no,
        body.fields[list_position(head.fields, 'date')] AS date_field,
        body.fields[list_position(head.fields, 'close')] AS close_field,
        try_cast(regexp_extract(date_field, '^\d{4}-\d\d-\d\d$') AS DATE) AS trade_date,
        try_cast(regexp_extract(close_field, '^[\d.eE+-]+$') AS DOUBLE) AS close_price
    FROM split head JOIN split body USING (asset)
    WHERE asset != '' AND head.line_no = 1 AND body.line_no > 1
        AND list_contains(head.fields, 'close') AND len(head.fields) = len(body.fields)
)
SELECT asset, line_no, trade_date, if(isfinite(close_price), close_price, NULL) AS close_price
FROM picked
WHERE trade_date IS NOT NULL
