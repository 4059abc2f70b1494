WITH latest AS (
    SELECT * FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY arrival_no DESC) = 1
), steps AS (
    SELECT artist, song, lead(artist) OVER items AS next_artist, lead(song) OVER items AS next_song
    FROM latest
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    WINDOW items AS (PARTITION BY session_id ORDER BY item_in_session)
), counts AS (
    SELECT *, count(*) AS transitions FROM steps WHERE next_song IS NOT NULL GROUP BY ALL
)
SELECT artist, song,
       row_number() OVER (
           PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song
       )::INT AS position,
       next_artist, next_song, transitions,
       transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM counts
QUALIFY position <= 5
