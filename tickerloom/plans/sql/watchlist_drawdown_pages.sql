-- Each list's distinct assets in list order, with their drawdowns.
WITH members AS (
    SELECT list_id, asset,
        CAST(row_number() OVER (PARTITION BY list_id ORDER BY min(list_pos)) - 1 AS INT) AS page_index
    FROM watchlists
    GROUP BY list_id, asset
)
SELECT * EXCLUDE (market) FROM members LEFT JOIN {parts/drawdowns} USING (asset)
