SELECT arrival_no,
       row_number() OVER (
           ORDER BY ts, user_id, session_id NULLS FIRST, item_in_session NULLS FIRST, arrival_no
       ) - 1 AS songplay_id,
       epoch_ms(ts) AS start_time, user_id, session_id, item_in_session
FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
