-- Per pull, its points and the timestamps in all or only some of its series.
WITH times AS (
    SELECT pull_id, unix_ms, count(*) AS points, count(DISTINCT name) AS series
    FROM {parts/coin_points}
    GROUP BY pull_id, unix_ms
)
SELECT
    pull_id, asset, status,
    if(status = 'usable', CAST(coalesce(sum(points), 0) AS BIGINT), NULL) AS points,
    if(status = 'usable', count(unix_ms) FILTER (series = 3), NULL) AS joined_rows,
    if(status = 'usable', count(unix_ms) FILTER (series < 3), NULL) AS lost_timestamps
FROM {parts/coin_pulls} LEFT JOIN times USING (pull_id)
GROUP BY pull_id, asset, status
