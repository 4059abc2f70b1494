WITH missing AS (
    SELECT 'songplays.user_id' AS relation, user_id AS missing_id
    FROM stored_songplays ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'songplays.song_id', song_id FROM stored_songplays ANTI JOIN stored_songs USING (song_id)
    UNION ALL
    SELECT 'songplays.artist_id', artist_id
    FROM stored_songplays ANTI JOIN stored_artists USING (artist_id)
    UNION ALL
    SELECT 'songs.artist_id', artist_id FROM stored_songs ANTI JOIN stored_artists USING (artist_id)
)
SELECT relation, missing_id, count(*) AS row_count FROM missing GROUP BY ALL
