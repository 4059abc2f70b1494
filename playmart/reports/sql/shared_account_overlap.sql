WITH spans AS (
    SELECT user_id, session_id, min(ts) AS started, max(ts) AS ended, min(location) AS place
    FROM listen_log
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND location IS NOT NULL AND user_id <> ''
    GROUP BY ALL
)
SELECT a.user_id,
       (SELECT count(*) FROM spans s WHERE s.user_id = a.user_id) AS sessions,
       count(DISTINCT a.session_id) AS clashing_sessions,
       count(DISTINCT a.place) AS places,
       epoch_ms(min(greatest(a.started, b.started))) AS first_clash
FROM spans a
JOIN spans b ON a.user_id = b.user_id AND a.place <> b.place
            AND a.started <= b.ended AND b.started <= a.ended
GROUP BY a.user_id
