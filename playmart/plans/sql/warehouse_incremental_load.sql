WITH records AS (
    SELECT left(COLUMNS(['song_id', 'title', 'artist_id', 'artist_name', 'artist_location']), 256),
           year, duration, artist_latitude, artist_longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL
), plays AS (
    SELECT *, date_trunc('second', epoch_ms(ts)) AS start_time
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), counts(table_name, rows_before, rows_inserted) AS (
    SELECT 'songs', (SELECT count(*) FROM stored_songs),
           count(DISTINCT (song_id, title, artist_id, year, duration))
    FROM records ANTI JOIN stored_songs USING (song_id)
    WHERE song_id IS NOT NULL
    UNION ALL
    SELECT 'artists', (SELECT count(*) FROM stored_artists),
           count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
    FROM records ANTI JOIN stored_artists USING (artist_id)
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM stored_users),
           count(DISTINCT (user_id, first_name, last_name, gender, level))
    FROM plays ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'songplays', (SELECT count(*) FROM stored_songplays),
           count(DISTINCT (start_time, user_id, level, song_id, artist_id, session_id, location,
                           user_agent))
    FROM plays p
    JOIN records ON title = song AND song_id IS NOT NULL
    ANTI JOIN stored_songplays s ON s.user_id = p.user_id
        AND epoch_us(s.start_time) = epoch_us(p.start_time)
        AND s.session_id IS NOT DISTINCT FROM p.session_id
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
