WITH records AS (
    SELECT *, if(monthly, date_trunc('month', file_date), DATE '2000-01-01') AS load
    FROM song_catalog, (VALUES (true), (false)) stars(monthly)
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), plays AS (
    SELECT *, if(monthly, date_trunc('month', file_date), DATE '2000-01-01') AS load
    FROM listen_log, (VALUES (true), (false)) stars(monthly)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), songs AS (
    FROM records QUALIFY row_number() OVER (PARTITION BY monthly, song_id ORDER BY load, arrival_no) = 1
), artists AS (
    FROM records QUALIFY row_number() OVER (PARTITION BY monthly, artist_id ORDER BY load, arrival_no) = 1
), recordings AS (
    SELECT monthly, songs.load, songs.song_id, artist_id, songs.title, songs.duration, artists.artist_name
    FROM songs JOIN artists USING (monthly, artist_id)
), entries(table_name, monthly, row_key, content) AS (
    SELECT 'songs', monthly, song_id, (title, artist_id, year, duration)::VARCHAR FROM songs
    UNION ALL
    SELECT 'artists', monthly, artist_id,
           (artist_name, artist_location, artist_latitude, artist_longitude)::VARCHAR
    FROM artists
    UNION ALL SELECT DISTINCT 'time', monthly, ts::VARCHAR, '' FROM plays
    UNION ALL
    SELECT 'users', monthly, user_id,
           arg_min((first_name, last_name, gender)::VARCHAR, (load, ts, arrival_no))
    FROM plays GROUP BY monthly, user_id
    UNION ALL
    SELECT 'songplays', p.monthly, arrival_no::VARCHAR, min((song_id, artist_id))::VARCHAR
    FROM plays p
    LEFT JOIN recordings r ON r.monthly = p.monthly AND r.load <= p.load
        AND title = song AND artist_name = artist AND duration = length
    GROUP BY p.monthly, arrival_no
), keys AS (
    SELECT table_name, max(content) FILTER (monthly) AS ours, max(content) FILTER (NOT monthly) AS theirs
    FROM entries GROUP BY table_name, row_key
)
SELECT table_name, count(ours) AS rows_incremental, count(theirs) AS rows_rebuilt,
       count(*) - count(theirs) AS only_incremental, count(*) - count(ours) AS only_rebuilt,
       count(*) FILTER (ours <> theirs) AS changed
FROM keys
GROUP BY table_name
