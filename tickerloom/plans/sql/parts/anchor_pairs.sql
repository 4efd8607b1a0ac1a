-- Each other asset's returns beside the anchor's, numbered from the latest shared date.
SELECT
    own.asset, own.market, date, own.r AS x, anchor.r AS y,
    CAST(row_number() OVER (PARTITION BY own.asset ORDER BY date DESC) AS INT) AS recency
FROM {parts/returns} own JOIN {parts/returns} anchor USING (date)
WHERE anchor.asset = 'korvantis' AND own.asset != 'korvantis'
