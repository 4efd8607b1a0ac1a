-- The stream ends where the batch ingest does.
SELECT * EXCLUDE (utc_text) FROM {coin_history_ingest}
