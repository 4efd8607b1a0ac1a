-- The lines of the latest version of every archived file.
WITH latest AS (
    SELECT file_path, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM history_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1
)
SELECT file_path, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INT) AS line_no FROM latest
