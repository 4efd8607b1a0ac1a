-- The first name that each asset can reach along links.
WITH RECURSIVE links AS (
    SELECT unnest([asset_a, asset_b]) AS near_end, unnest([asset_b, asset_a]) AS far_end
    FROM {market_correlated_pairs}
    WHERE correlation >= 0.9
), reached AS (
    SELECT asset, asset AS relative FROM {parts/prices}
    UNION
    SELECT asset, far_end FROM reached JOIN links ON near_end = relative
)
SELECT asset, min(relative) AS family, count(DISTINCT relative) AS family_size FROM reached GROUP BY asset
