-- The cells of the wide history whose column name contains a keyword.
WITH cells AS (
    SELECT
        date,
        asset || unnest(['-price', '-mc', '-vol', '-supply', '-supply-24h-change', '-vol-24h-change']) AS column_name,
        unnest([price, market_cap, volume, supply, supply_24h_change, vol_24h_change]) AS cell_value
    FROM {stablecoin_pages}
)
SELECT keyword || '-time-history' AS sheet, column_name, date, cell_value
FROM cells JOIN unnest(['mc', 'price', 'vol', 'supply']) AS keywords(keyword) ON contains(column_name, keyword)
