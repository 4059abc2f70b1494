WITH accepted AS (
    SELECT try_cast(session_id AS BIGINT) AS session_id, try_cast(user_id AS BIGINT) AS user_id,
           try_cast(item_in_session AS INT) AS item_in_session,
           artist, song, first_name, last_name, arrival_no
    FROM event_export e
    WHERE artist <> '' AND e.session_id SIMILAR TO '[0-9]{1,18}'
      AND e.user_id SIMILAR TO '[0-9]{1,18}' AND e.item_in_session SIMILAR TO '[0-9]{1,9}'
), latest AS (
    SELECT * FROM accepted
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY session_id, user_id, item_in_session)
)
SELECT session_id, user_id, item_in_session,
       row_number() OVER (PARTITION BY session_id, user_id ORDER BY item_in_session)::INT AS position,
       artist, song, first_name, last_name
FROM latest
