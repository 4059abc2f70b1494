WITH facts AS (
    SELECT user_id, coalesce(level, 'unknown') AS level,
           coalesce((SELECT min(gender) FROM stored_users u WHERE u.user_id = p.user_id),
                    'unknown') AS gender,
           coalesce((SELECT (max(year) // 10 * 10)::VARCHAR FROM stored_songs s
                     WHERE s.song_id = p.song_id AND year > 0), 'unknown') AS decade
    FROM stored_songplays p
)
SELECT level, gender, decade, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM facts
GROUP BY CUBE (level, gender, decade)
HAVING count(*) > 0
