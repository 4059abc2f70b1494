WITH plays AS (
    SELECT DISTINCT user_id, ts, artist, song
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> '' AND ts IS NOT NULL
      AND artist IS NOT NULL AND song IS NOT NULL
), volumes AS (
    SELECT user_id, count(*) AS plays, count(DISTINCT (artist, song)) AS songs,
           count(DISTINCT artist) AS artists, count(DISTINCT epoch_ms(ts)::DATE) AS active_days,
           epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play
    FROM plays
    GROUP BY user_id
), shares AS (
    SELECT user_id, artist, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM plays
    GROUP BY user_id, artist
), tastes AS (
    SELECT user_id, first(artist ORDER BY share DESC, artist) AS top_artist,
           max(share) AS top_artist_share, 1 / sum(share * share) AS effective_artists
    FROM shares
    GROUP BY user_id
)
SELECT * FROM volumes JOIN tastes USING (user_id)
