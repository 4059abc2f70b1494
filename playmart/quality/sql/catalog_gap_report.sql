WITH gaps AS (
    SELECT artist, song, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM listen_log
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM song_catalog
                      WHERE title = song AND artist_name = artist AND duration = length)
    GROUP BY artist, song
)
SELECT artist, song,
       CASE WHEN EXISTS (SELECT 1 FROM song_catalog WHERE title = song AND artist_name = artist)
                THEN 'other_duration'
            WHEN EXISTS (SELECT 1 FROM song_catalog WHERE title = song) THEN 'other_artist'
            ELSE 'unknown_title' END AS reason,
       plays, listeners
FROM gaps
