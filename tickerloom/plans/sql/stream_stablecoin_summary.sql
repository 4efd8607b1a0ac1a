-- The stream ends where the summary page does.
SELECT * EXCLUDE (market_cap, volume) FROM {stablecoin_summary_page}
