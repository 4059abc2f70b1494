SELECT *, false AS is_new FROM stored_users
UNION ALL
SELECT DISTINCT user_id, first_name, last_name, gender, level, true
FROM listen_log ANTI JOIN stored_users USING (user_id)
WHERE page = 'NextSong' AND user_id <> ''
