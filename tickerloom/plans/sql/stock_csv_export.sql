-- Exported files read back as the distinct bars.
SELECT * EXCLUDE (row_id) FROM {parts/bars}
