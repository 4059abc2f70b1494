WITH earliest AS (
    SELECT p.arrival_no, song_id, artist_id, r.file_date AS resolved_on,
           (r.file_date - p.file_date)::INT AS days_waited
    FROM listen_log p
    JOIN song_catalog r ON title = song AND artist_name = artist AND duration = length
    WHERE page = 'NextSong' AND song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.arrival_no ORDER BY r.file_date, r.arrival_no) = 1
)
SELECT * FROM earliest WHERE days_waited > 0
