WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id
          FROM stored_songplays WHERE session_id IS NOT NULL)
), pairs AS (
    SELECT a.song_id, b.song_id AS related_song_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT song_id,
       row_number() OVER (
           PARTITION BY song_id ORDER BY jaccard DESC, shared_sessions DESC, related_song_id
       )::INT AS position,
       related_song_id, shared_sessions, jaccard
FROM pairs
QUALIFY position <= 10
