WITH plays AS (
    SELECT ts, ts + floor(max(length))::BIGINT * 1000 AS ends
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400
    GROUP BY session_id, item_in_session, ts
), starts AS (
    SELECT ts, count(*) AS started FROM plays GROUP BY ts
), loads AS (
    SELECT s.ts, s.started, count(*) AS running
    FROM starts s JOIN plays p ON p.ts <= s.ts AND s.ts < p.ends
    GROUP BY ALL
)
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, sum(started)::BIGINT AS plays_started,
       max(running) AS peak, epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_at
FROM loads
GROUP BY 1
