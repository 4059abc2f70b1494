WITH placed AS (
    SELECT file_path, coalesce(page = 'NextSong', false) AS is_play,
           row_number() OVER (PARTITION BY file_path ORDER BY arrival_no) - 1 AS ordinal
    FROM listen_log
), judged AS (
    SELECT *, is_play AND file_path = min(file_path) OVER (PARTITION BY is_play, ordinal) AS is_kept
    FROM placed
)
SELECT file_path, count(*) FILTER (is_play) AS plays, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_play AND NOT is_kept) AS dropped,
       min(ordinal) FILTER (is_kept) AS first_kept_ordinal
FROM judged
GROUP BY file_path
