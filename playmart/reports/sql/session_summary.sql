WITH latest AS (
    SELECT * FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY arrival_no DESC) = 1
)
SELECT session_id,
       first(user_id ORDER BY item_in_session) FILTER (user_id <> '') AS user_id,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, max(ts) - min(ts) AS duration_ms,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY item_in_session) AS entry_page,
       last(page ORDER BY item_in_session) AS exit_page
FROM latest
GROUP BY session_id
