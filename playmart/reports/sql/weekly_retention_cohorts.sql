WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), members AS (
    SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
