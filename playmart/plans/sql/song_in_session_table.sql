WITH accepted AS (
    SELECT try_cast(session_id AS BIGINT) AS session_id,
           try_cast(item_in_session AS INT) AS item_in_session,
           artist, song, try_cast(length AS FLOAT) AS length, arrival_no
    FROM event_export e
    WHERE artist <> '' AND e.session_id SIMILAR TO '[0-9]{1,18}'
      AND e.item_in_session SIMILAR TO '[0-9]{1,9}' AND e.length SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
)
SELECT * EXCLUDE (arrival_no)
FROM accepted
QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY session_id, item_in_session)
