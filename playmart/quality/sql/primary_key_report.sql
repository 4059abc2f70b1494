WITH held AS (
    SELECT 'songplays' AS table_name, user_id AS key_id,
           make_timestamp(epoch_us(start_time)) AS start_time, session_id, count(*) AS row_count,
           count(DISTINCT (level, song_id, artist_id, location, user_agent)) AS versions
    FROM stored_songplays GROUP BY ALL
    UNION ALL
    SELECT 'users', user_id, NULL, NULL, count(*),
           count(DISTINCT (first_name, last_name, gender, level))
    FROM stored_users GROUP BY user_id
    UNION ALL
    SELECT 'songs', song_id, NULL, NULL, count(*), count(DISTINCT (title, artist_id, year, duration))
    FROM stored_songs GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id, NULL, NULL, count(*),
           count(DISTINCT (name, location, latitude, longitude))
    FROM stored_artists GROUP BY artist_id
)
SELECT * FROM held WHERE row_count > 1
