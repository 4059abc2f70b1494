WITH days AS (
    SELECT file_date, count(*) AS row_count FROM listen_log GROUP BY file_date
), calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM days
), compared AS (
    SELECT file_date, coalesce(row_count, 0) AS row_count,
           (SELECT median(earlier.row_count) FROM days earlier
            WHERE calendar.file_date - earlier.file_date IN (7, 14, 21, 28)) AS usual_rows
    FROM calendar LEFT JOIN days USING (file_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN usual_rows IS NULL THEN 'new'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
