WITH held(table_name, partition_date, user_id) AS (
    SELECT 'log', file_date, user_id FROM listen_log
    UNION ALL
    SELECT 'songplays', date_trunc('month', epoch_ms(epoch_ms(start_time)))::DATE, user_id
    FROM stored_songplays
    UNION ALL SELECT 'users', NULL, user_id FROM stored_users
), marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM erasure_requests WHERE user_id <> ''), false) AS erased
    FROM held
)
SELECT table_name, partition_date, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(DISTINCT user_id) FILTER (erased) AS users_erased,
       count(*) FILTER (NOT erased) AS rows_after, bool_or(erased) AS rewritten
FROM marked
GROUP BY ALL
