WITH records AS (
    SELECT * FROM song_catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), compared AS (
    SELECT 'song' AS entity, r.arrival_no, song_id AS entity_id, k.arrival_no AS kept_arrival_no,
           concat_ws(',',
               CASE WHEN r.title IS DISTINCT FROM k.title THEN 'title' END,
               CASE WHEN r.artist_id IS DISTINCT FROM k.artist_id THEN 'artist_id' END,
               CASE WHEN r.year IS DISTINCT FROM k.year THEN 'year' END,
               CASE WHEN r.duration IS DISTINCT FROM k.duration THEN 'duration' END) AS changed
    FROM records r
    JOIN (SELECT DISTINCT ON (song_id) * FROM records ORDER BY arrival_no) k USING (song_id)
    UNION ALL
    SELECT 'artist', r.arrival_no, artist_id, k.arrival_no, concat_ws(',',
        CASE WHEN r.artist_name IS DISTINCT FROM k.artist_name THEN 'artist_name' END,
        CASE WHEN r.artist_location IS DISTINCT FROM k.artist_location THEN 'artist_location' END,
        CASE WHEN r.artist_latitude IS DISTINCT FROM k.artist_latitude THEN 'artist_latitude' END,
        CASE WHEN r.artist_longitude IS DISTINCT FROM k.artist_longitude THEN 'artist_longitude' END)
    FROM records r
    JOIN (SELECT DISTINCT ON (artist_id) * FROM records ORDER BY arrival_no) k USING (artist_id)
)
SELECT * FROM compared WHERE changed <> ''
