WITH days AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS day
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS island FROM days
), runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
    FROM islands
    GROUP BY user_id, island
)
SELECT user_id, count(*)::INT AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       coalesce(max(days) FILTER (last_day = (SELECT max(day) FROM days)), 0) AS current_days
FROM runs
GROUP BY user_id
