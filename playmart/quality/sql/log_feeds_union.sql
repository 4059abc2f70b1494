WITH logged AS (
    SELECT DISTINCT ON (session_id, item_in_session)
           session_id AS session, item_in_session AS item, arrival_no, ts,
           [nullif(user_id, ''), nullif(page, ''), nullif(artist, ''), nullif(song, '')] AS fields
    FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    ORDER BY arrival_no DESC
), exported AS (
    SELECT DISTINCT ON (session, item)
           try_cast(session_id AS BIGINT) AS session, try_cast(item_in_session AS INT) AS item,
           arrival_no,
           [nullif(user_id, ''), nullif(page, ''), nullif(artist, ''), nullif(song, '')] AS fields
    FROM event_export
    WHERE session_id SIMILAR TO '[0-9]{1,18}' AND item_in_session SIMILAR TO '[0-9]{1,9}'
    ORDER BY arrival_no DESC
), joined AS (
    SELECT session, item, ts, coalesce(j.fields, c.fields) AS fields,
           CASE WHEN c.arrival_no IS NULL THEN 'json'
                WHEN j.arrival_no IS NULL THEN 'csv' ELSE 'both' END AS found_in,
           j.fields IS DISTINCT FROM c.fields AS differs
    FROM logged j FULL JOIN exported c USING (session, item)
)
SELECT session AS session_id, item AS item_in_session, found_in, fields[1] AS user_id,
       fields[2] AS page, fields[3] AS artist, fields[4] AS song, ts,
       CASE WHEN found_in = 'both' THEN differs END AS differs
FROM joined
