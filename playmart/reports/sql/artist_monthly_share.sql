WITH facts AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(start_time)))::DATE AS month_start,
           artist_id, level,
           coalesce((SELECT max(duration) FROM stored_songs s
                     WHERE s.song_id = p.song_id AND isfinite(duration) AND duration > 0), 0) AS heard
    FROM stored_songplays p
), totals AS (
    SELECT month_start, artist_id, count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays, sum(heard) AS seconds
    FROM facts
    GROUP BY ALL
)
SELECT month_start, artist_id,
       (SELECT min(name) FROM stored_artists a WHERE a.artist_id = t.artist_id) AS name,
       plays, paid_plays, seconds,
       seconds / nullif(sum(seconds) OVER (PARTITION BY month_start), 0) AS share
FROM totals t
