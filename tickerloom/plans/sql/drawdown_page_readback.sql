-- The listed coins in list order, with their drawdowns.
WITH listed AS (
    SELECT asset, CAST(row_number() OVER (ORDER BY min(list_pos)) - 1 AS INT) AS page_index
    FROM page_assets
    WHERE page_name = 'ath'
    GROUP BY asset
)
SELECT * FROM listed LEFT JOIN {ath_drawdown_page} USING (asset)
