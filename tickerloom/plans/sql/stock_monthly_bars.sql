-- Daily bars rolled up by month.
SELECT
    asset, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*) AS trading_days,
    arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, trade_date) AS close_price, sum(volume) AS volume
FROM {parts/stock_days}
GROUP BY ALL
