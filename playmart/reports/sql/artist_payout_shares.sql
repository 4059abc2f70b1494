WITH plays AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id
    FROM stored_songplays
    WHERE level = 'paid'
), weighed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month_start) AS pooled,
           1 / count(*) OVER (PARTITION BY month_start, user_id)
             / count(DISTINCT user_id) OVER (PARTITION BY month_start) AS followed
    FROM plays
)
SELECT month_start, artist_id, count(*) AS paid_plays, count(DISTINCT user_id) AS paying_listeners,
       sum(pooled) AS pro_rata_share, sum(followed) AS user_centric_share
FROM weighed
GROUP BY month_start, artist_id
