WITH firsts AS (
    SELECT epoch_ms(ts)::DATE AS event_date, min(file_date) AS delivered
    FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL AND ts IS NOT NULL
    GROUP BY session_id, item_in_session, ts
), delays AS (
    SELECT event_date, (delivered - event_date)::INT AS delay_days,
           cume_dist() OVER (PARTITION BY event_date ORDER BY delivered) AS share
    FROM firsts
)
SELECT event_date, delay_days, count(*) AS events, max(share) AS complete_share
FROM delays
GROUP BY ALL
