-- The dashboard's rules on the drawdown, supply and comparison sheets.
WITH levels AS (
    SELECT
        'drawdown' AS sheet, 'percent_drawdown' AS series_label, page_index AS row_index,
        CAST(0.8 AS DOUBLE) AS threshold, percent_drawdown AS current_level
    FROM unnest([0, 1]) AS watched(page_index) LEFT JOIN {drawdown_page_readback} USING (page_index)
    UNION ALL
    SELECT sheet, column_name, -1, 0.01, last(cell_value ORDER BY date)
    FROM {stablecoin_keyword_sheets}
    WHERE sheet = 'supply-time-history' AND ends_with(column_name, '-supply-24h-change')
    GROUP BY sheet, column_name
    UNION ALL
    SELECT 'comparison', asset, -1, 2 * stddev_samp(price), stddev_samp(price)
    FROM (SELECT DISTINCT asset FROM page_assets WHERE page_name = 'comparison')
    LEFT JOIN {price_comparison_page} USING (asset)
    GROUP BY asset
)
SELECT *, coalesce(current_level > threshold, false) AS triggered FROM levels
