SELECT song_id, title, artist_id, year, duration, false AS is_new FROM stored_songs
UNION ALL
SELECT DISTINCT left(song_id, 256), left(title, 256), left(artist_id, 256), year, duration, true
FROM song_catalog
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
  AND left(song_id, 256) NOT IN (SELECT song_id FROM stored_songs)
