WITH delivered AS (
    SELECT *, date_trunc('week', file_date)::DATE AS week FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL AND ts IS NOT NULL
), moments AS (
    SELECT DISTINCT week AS delivery_week, unnest([false, true]) AS applied FROM delivered
), current AS (
    SELECT * FROM moments JOIN delivered ON week < delivery_week + applied::INTEGER
    QUALIFY row_number() OVER (
        PARTITION BY delivery_week, applied, session_id, item_in_session, ts ORDER BY arrival_no DESC
    ) = 1
)
SELECT delivery_week, epoch_ms(ts)::DATE AS play_date, artist, song,
       count(*) FILTER (NOT applied) AS plays_before, count(*) FILTER (applied) AS plays_after
FROM current
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
HAVING plays_before <> plays_after
