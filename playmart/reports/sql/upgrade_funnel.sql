WITH used AS (
    SELECT user_id, ts, page, level FROM listen_log WHERE ts IS NOT NULL AND user_id <> ''
), played AS (
    SELECT user_id, min(ts) AS since FROM used WHERE page = 'NextSong' AND level = 'free' GROUP BY 1
), offered AS (
    SELECT user_id, min(ts) AS since, min(ts - p.since) AS waited
    FROM used JOIN played p USING (user_id) WHERE page = 'Upgrade' AND ts >= p.since GROUP BY 1
), upgraded AS (
    SELECT user_id, min(ts) AS since, min(ts - p.since) AS waited
    FROM used JOIN offered p USING (user_id) WHERE page = 'Submit Upgrade' AND ts >= p.since
    GROUP BY 1
), paying AS (
    SELECT user_id, min(ts - p.since) AS waited
    FROM used JOIN upgraded p USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts >= p.since
    GROUP BY 1
), steps AS (
    SELECT 1 AS step, count(*) AS users, NULL::DOUBLE AS mean_seconds FROM played
    UNION ALL SELECT 2, count(*), avg(waited) / 1000 FROM offered
    UNION ALL SELECT 3, count(*), avg(waited) / 1000 FROM upgraded
    UNION ALL SELECT 4, count(*), avg(waited) / 1000 FROM paying
)
SELECT step, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, mean_seconds
FROM steps
