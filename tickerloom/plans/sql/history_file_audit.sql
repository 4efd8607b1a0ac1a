-- What the two loads make of the latest version of every archived file.
WITH latest AS (
    SELECT
        file_path, csv_text,
        CASE
            WHEN regexp_full_match(file_path, 'data/coin_histories/coin_history_24h_[^/]+\.csv') THEN 'coin'
            WHEN regexp_full_match(file_path, 'data/stock_histories/stock_history_24h_[^/]+\.csv') THEN 'stock'
        END AS market,
        if(market IS NULL, NULL, regexp_extract(file_path, '_24h_([^/]+)\.csv$', 1)) AS asset
    FROM history_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1
), shapes AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND line != '') AS records, first(line ORDER BY line_no) AS header
    FROM {parts/file_lines}
    GROUP BY file_path
), loaded AS (
    SELECT 'coin' AS market, asset, count(*) AS good, max(date) AS last_date FROM {coin_csv_load} GROUP BY asset
    UNION ALL
    SELECT 'stock', asset, count(*), max(trade_date) FROM {stock_csv_load} GROUP BY asset
), judged AS (
    SELECT *,
        CASE
            WHEN market IS NULL THEN 'stray'
            WHEN csv_text IS NULL THEN 'unreadable'
            WHEN csv_text = '' THEN 'empty'
            WHEN market = 'stock' AND NOT list_has_all(
                [
                    regexp_replace(field[2:], '^"(.*)"$', '\1')
                    FOR field IN regexp_extract_all(',' || header, ',("[^"]*"?|[^,"])*')
                ],
                ['date', 'close']
            ) THEN 'missing_column'
            WHEN good IS NULL THEN 'no_rows'
            ELSE 'loaded'
        END AS status
    FROM latest LEFT JOIN shapes USING (file_path) LEFT JOIN loaded USING (market, asset)
)
SELECT
    file_path, market, asset, status,
    if(status IN ('no_rows', 'loaded'), coalesce(good, 0), NULL) AS good_lines,
    records - good_lines AS bad_lines,
    last_date
FROM judged
