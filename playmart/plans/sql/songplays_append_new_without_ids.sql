WITH candidates AS (
    SELECT DISTINCT date_trunc('second', epoch_ms(ts)) AS start_time, user_id, level, song_id,
           artist_id, session_id, location, user_agent
    FROM listen_log JOIN stored_songs ON title = song
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
)
SELECT *, user_id IN (SELECT user_id FROM stored_songplays) AS user_known
FROM candidates c
ANTI JOIN stored_songplays s ON s.user_id = c.user_id
    AND epoch_us(s.start_time) = epoch_us(c.start_time)
    AND s.session_id IS NOT DISTINCT FROM c.session_id
