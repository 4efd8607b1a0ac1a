-- The current drawdown of every coin.
SELECT asset, current_price, ath_price, percent_drawdown FROM {parts/drawdowns} WHERE market = 'coin'
