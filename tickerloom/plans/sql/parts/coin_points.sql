-- Every point of every usable coin pull. Of a repeated timestamp, the first has occurrence 1.
WITH series AS (
    SELECT pull_id, asset, name, try_cast(json_extract(doc, name) AS DOUBLE[][]) AS points
    FROM {parts/coin_pulls}, unnest(['prices', 'market_caps', 'total_volumes']) AS named(name)
    WHERE status = 'usable'
), points AS (
    SELECT pull_id, asset, name, unnest(points) AS point, generate_subscripts(points, 1) AS place FROM series
)
SELECT
    pull_id, asset, name, CAST(point[1] AS BIGINT) AS unix_ms, point[2] AS amount,
    row_number() OVER (PARTITION BY pull_id, name, point[1] ORDER BY place) AS occurrence
FROM points
