WITH numbered AS (
    SELECT 'songplays' AS table_name,
           row_number() OVER (ORDER BY songplay_id, song_id NULLS LAST)::INT AS position,
           songplay_id::VARCHAR AS row_key, song_id AS label, count(*) OVER () AS table_rows
    FROM stored_songplays
    UNION ALL
    SELECT 'users', row_number() OVER (ORDER BY user_id, last_name NULLS LAST)::INT,
           user_id, last_name, count(*) OVER ()
    FROM stored_users
    UNION ALL
    SELECT 'songs', row_number() OVER (ORDER BY song_id, title NULLS LAST)::INT,
           song_id, title, count(*) OVER ()
    FROM stored_songs
    UNION ALL
    SELECT 'artists', row_number() OVER (ORDER BY artist_id, name NULLS LAST)::INT,
           artist_id, name, count(*) OVER ()
    FROM stored_artists
)
SELECT * FROM numbered WHERE position <= 5
