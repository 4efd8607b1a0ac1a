-- For each anchor date, every asset's latest price of the week up to it.
SELECT asset, anchor.date, arg_max(price, own.date) AS price, CAST(anchor.date - max(own.date) AS INT) AS age_days
FROM {parts/anchor_dates} anchor JOIN {parts/prices} own ON own.date BETWEEN anchor.date - 7 AND anchor.date
WHERE price IS NOT NULL
GROUP BY asset, anchor.date
