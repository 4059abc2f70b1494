WITH plays AS (
    SELECT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), ruled AS (
    SELECT 'every_play' AS user_rule, user_id FROM plays
    UNION ALL
    SELECT 'distinct_rows', user_id FROM plays GROUP BY user_id, first_name, last_name, gender, level
    UNION ALL
    SELECT 'latest_level', user_id FROM plays GROUP BY user_id
    UNION ALL
    SELECT 'one_per_level', arg_min(user_id, arrival_no) FROM plays WHERE level IS NOT NULL
    GROUP BY level
), per_user AS (
    SELECT user_rule, count(*) AS n FROM ruled GROUP BY user_rule, user_id
)
SELECT user_rule, sum(n)::BIGINT AS row_count, count(*) AS users,
       count(*) FILTER (n > 1) AS repeated_users, max(n) AS max_rows_per_user
FROM per_user
GROUP BY user_rule
