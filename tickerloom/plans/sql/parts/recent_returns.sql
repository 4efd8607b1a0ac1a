-- The returns of the 90 calendar dates that end on the last date with a coin quote.
WITH latest AS (SELECT max(date) AS last_date FROM {parts/quotes})
SELECT asset, date, market, r, last_date - date AS age
FROM {parts/returns} JOIN latest ON date BETWEEN last_date - 89 AND last_date
