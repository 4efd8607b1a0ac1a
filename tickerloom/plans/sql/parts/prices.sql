-- One price per asset and date, coins and stocks together.
SELECT asset, date, 'coin' AS market, price FROM {parts/coin_days}
UNION ALL
SELECT asset, trade_date, 'stock', close_price FROM {parts/stock_days}
