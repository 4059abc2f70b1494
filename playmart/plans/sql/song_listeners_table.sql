SELECT song, try_cast(user_id AS BIGINT) AS user_id,
       arg_max(first_name, arrival_no) AS first_name, arg_max(last_name, arrival_no) AS last_name
FROM event_export e
WHERE artist <> '' AND song <> '' AND e.user_id SIMILAR TO '[0-9]{1,18}'
GROUP BY 1, 2
