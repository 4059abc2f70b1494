WITH plays AS (
    SELECT (isodow(epoch_ms(ts)) - 1) * 24 + hour(epoch_ms(ts)) AS slot,
           coalesce(level, '') AS level, nullif(user_id, '') AS user_id
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour,
       count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays,
       count(*) FILTER (level NOT IN ('free', 'paid')) AS other_plays,
       count(DISTINCT user_id) AS listeners
FROM range(168) AS slots(slot) LEFT JOIN plays USING (slot)
GROUP BY slot
