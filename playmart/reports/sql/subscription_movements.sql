WITH events AS (
    SELECT *, date_trunc('week', epoch_ms(ts))::DATE AS week_start
    FROM listen_log
    WHERE ts IS NOT NULL AND user_id <> ''
), submits AS (
    SELECT user_id, ts, week_start, arg_max(page, arrival_no) = 'Submit Upgrade' AS pays,
           lag(pays) OVER (PARTITION BY user_id ORDER BY ts) AS paid_before
    FROM events
    WHERE page IN ('Submit Upgrade', 'Submit Downgrade')
    GROUP BY user_id, ts, week_start
), users AS (
    SELECT min(week_start) AS week_start,
           coalesce((SELECT NOT arg_min(pays, ts) FROM submits s WHERE s.user_id = e.user_id),
                    arg_min(level, (ts, arrival_no)) = 'paid') AS paid
    FROM events e
    GROUP BY user_id
), weeks AS (
    SELECT week_start,
           (SELECT count(*) FROM users u WHERE u.week_start = c.week_start) AS sign_ups,
           (SELECT count(*) FROM users u WHERE u.week_start = c.week_start AND paid) AS paid_sign_ups,
           (SELECT count(*) FROM submits s
            WHERE s.week_start = c.week_start AND pays AND paid_before IS NOT TRUE) AS upgrades,
           (SELECT count(*) FROM submits s
            WHERE s.week_start = c.week_start AND NOT pays AND paid_before IS NOT FALSE) AS downgrades
    FROM (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
          FROM events) c(week_start)
)
SELECT * EXCLUDE net, (sum(net) OVER so_far - net)::BIGINT AS paying_at_start,
       (sum(net) OVER so_far)::BIGINT AS paying_at_end
FROM (SELECT *, paid_sign_ups + upgrades - downgrades AS net FROM weeks)
WINDOW so_far AS (ORDER BY week_start)
