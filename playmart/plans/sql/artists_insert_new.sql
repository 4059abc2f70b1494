SELECT artist_id, name, location, latitude, longitude, false AS is_new FROM stored_artists
UNION ALL
SELECT DISTINCT left(artist_id, 256), left(artist_name, 256), left(artist_location, 256),
       artist_latitude, artist_longitude, true
FROM song_catalog
WHERE artist_id IS NOT NULL AND left(artist_id, 256) NOT IN (SELECT artist_id FROM stored_artists)
