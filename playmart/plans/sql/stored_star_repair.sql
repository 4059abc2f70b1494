WITH plays AS (
    SELECT min(songplay_id) AS songplay_id, * EXCLUDE songplay_id FROM stored_songplays GROUP BY ALL
), users AS (
    SELECT * FROM (
        SELECT NULL AS arrival_no, user_id, level, first_name, last_name, gender FROM stored_users
        UNION ALL SELECT arrival_no, user_id, level, first_name, last_name, gender FROM listen_log
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY arrival_no NULLS FIRST, level, first_name, last_name, gender
    ) = 1
), songs AS (
    SELECT * FROM (
        SELECT NULL AS arrival_no, song_id, title, artist_id, year, duration FROM stored_songs
        UNION ALL SELECT arrival_no, song_id, title, artist_id, year, duration FROM song_catalog
    )
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY arrival_no NULLS FIRST, title, artist_id, year, duration
    ) = 1
), artists AS (
    SELECT * FROM (
        SELECT NULL AS arrival_no, artist_id, name FROM stored_artists
        UNION ALL SELECT arrival_no, artist_id, artist_name FROM song_catalog
    )
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY arrival_no NULLS FIRST, name) = 1
)
SELECT songplay_id, epoch_ms(epoch_ms(start_time)) AS start_time,
       dayofweek(epoch_ms(epoch_ms(start_time)))::INTEGER AS weekday, user_id, last_name, users.level,
       song_id, title, year, duration, plays.artist_id, name
FROM plays
LEFT JOIN users USING (user_id)
LEFT JOIN songs USING (song_id)
LEFT JOIN artists ON artists.artist_id = plays.artist_id
