WITH plays AS (
    SELECT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), people AS (
    (SELECT DISTINCT ON (user_id) *, true AS is_stored FROM stored_users
     ORDER BY level NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST)
    UNION ALL
    (SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, NULL, false
     FROM plays ANTI JOIN stored_users USING (user_id) ORDER BY ts, arrival_no)
), levels AS (
    SELECT user_id, last(level ORDER BY ts, arrival_no) AS played_level
    FROM plays WHERE level IS NOT NULL GROUP BY user_id
)
SELECT user_id, first_name, last_name, gender, coalesce(played_level, p.level) AS level,
       CASE WHEN NOT is_stored THEN 'inserted'
            WHEN coalesce(played_level, p.level) IS DISTINCT FROM p.level THEN 'updated'
            ELSE 'unchanged' END AS action
FROM people p LEFT JOIN levels USING (user_id)
