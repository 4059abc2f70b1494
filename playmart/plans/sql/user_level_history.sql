WITH levels AS (
    SELECT user_id, ts, arg_max(level, arrival_no) AS level
    FROM listen_log
    WHERE ts IS NOT NULL AND level IS NOT NULL AND user_id <> ''
    GROUP BY user_id, ts
), changes AS (
    SELECT * FROM levels
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER runs)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER runs) AS valid_to, lead(ts) OVER runs IS NULL AS is_current
FROM changes
WINDOW runs AS (PARTITION BY user_id ORDER BY ts)
