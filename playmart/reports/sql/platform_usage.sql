SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start,
       coalesce(nullif(trim(regexp_extract(user_agent, '\(([^;)]*)', 1), ' '), ''),
                'unknown') AS platform,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM listen_log
WHERE ts IS NOT NULL
GROUP BY 1, 2
