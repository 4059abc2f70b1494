WITH people AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> ''
), plays AS (
    SELECT DISTINCT date_trunc('second', epoch_ms(ts)) AS start_time, user_id, level, song_id,
           artist_id, session_id, location, user_agent
    FROM listen_log JOIN stored_songs ON title = song
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), counts(table_name, unstored, of_new_users, is_empty) AS (
    SELECT 'users', count(*), count(*), NOT EXISTS (FROM stored_users)
    FROM people ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'songplays', count(*),
           count(*) FILTER (p.user_id NOT IN (SELECT user_id FROM stored_songplays)),
           NOT EXISTS (FROM stored_songplays)
    FROM plays p
    ANTI JOIN stored_songplays s ON s.user_id = p.user_id
        AND epoch_us(s.start_time) = epoch_us(p.start_time)
        AND s.session_id IS NOT DISTINCT FROM p.session_id
), guarded AS (
    SELECT table_name, unstored, unnest(['whole_key', 'user_only', 'first_load_only']) AS guard,
           unnest([unstored, of_new_users, if(is_empty, unstored, 0)]) AS inserted
    FROM counts
)
SELECT table_name, guard, inserted, unstored - inserted AS lost FROM guarded
