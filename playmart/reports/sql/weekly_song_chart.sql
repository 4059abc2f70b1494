WITH plays AS (
    SELECT DISTINCT user_id, ts, artist, song
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> '' AND ts IS NOT NULL
      AND artist IS NOT NULL AND song IS NOT NULL
), counts AS (
    SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start, artist, song,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM plays
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start ORDER BY plays DESC, listeners DESC, artist, song)::INT AS position
    FROM counts
)
SELECT r.week_start, r.position, r.artist, r.song, r.plays, r.listeners,
       p.position AS previous_position
FROM ranked r
LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.artist = r.artist AND p.song = r.song
WHERE r.position <= 100
