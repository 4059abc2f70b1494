WITH latest AS (
    SELECT * FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY arrival_no DESC) = 1
), measured AS (
    SELECT p.artist, p.song, least((n.ts - p.ts) / 1000 / p.length, 1) AS heard
    FROM latest p
    JOIN latest n ON n.session_id = p.session_id AND n.item_in_session = p.item_in_session::BIGINT + 1
    WHERE p.page = 'NextSong' AND p.artist IS NOT NULL AND p.song IS NOT NULL
      AND isfinite(p.length) AND p.length > 0 AND n.ts >= p.ts
)
SELECT artist, song, count(*) AS measured_plays, count(*) FILTER (heard < 0.5) AS skips,
       count(*) FILTER (heard < 0.5) / count(*) AS skip_rate, avg(heard) AS mean_heard
FROM measured
GROUP BY artist, song
