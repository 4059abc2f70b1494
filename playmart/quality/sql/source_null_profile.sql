WITH log_text AS (
    SELECT COLUMNS(* EXCLUDE (arrival_no, file_path, file_date))::VARCHAR FROM listen_log
), catalog_text AS (
    SELECT COLUMNS(* EXCLUDE (arrival_no, file_path, file_date))::VARCHAR FROM song_catalog
), cells AS (
    SELECT 'listen_log' AS table_name, *
    FROM log_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM catalog_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
           count(*) FILTER (trim(cell, ' ') = '') AS blanks, count(DISTINCT cell) AS distinct_values
    FROM cells
    GROUP BY ALL
)
SELECT *, CASE WHEN column_name IN ('ts', 'user_id', 'song_id', 'artist_id')
               THEN "nulls" + blanks = 0 END AS passed
FROM counts
