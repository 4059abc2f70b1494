WITH used AS (
    SELECT * FROM listen_log WHERE ts IS NOT NULL AND user_id <> ''
), changes AS (
    SELECT user_id, ts, arrival_no, if(page = 'Submit Upgrade', 'paid', 'free') AS level
    FROM used
    WHERE page IN ('Submit Upgrade', 'Submit Downgrade')
)
SELECT p.arrival_no, p.user_id, p.level AS logged_level, c.level AS level_as_of,
       epoch_ms(c.ts) AS changed_at, coalesce(p.level <> c.level, false) AS mismatch
FROM used p LEFT JOIN changes c ON c.user_id = p.user_id AND c.ts <= p.ts
WHERE p.page = 'NextSong'
QUALIFY row_number() OVER (PARTITION BY p.arrival_no ORDER BY c.ts DESC, c.arrival_no DESC) = 1
