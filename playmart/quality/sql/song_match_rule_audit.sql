WITH plays AS (
    SELECT epoch_ms(ts)::DATE AS play_date, count(*) OVER (PARTITION BY ts) AS by_time,
           (SELECT count(*) FROM song_catalog
            WHERE title = song AND artist_name = artist AND duration = length) AS by_all,
           (SELECT count(*) FROM song_catalog WHERE title = song) AS by_title,
           (SELECT count(*) FROM song_catalog WHERE artist_name = artist) AS by_name
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL
), ruled AS (
    SELECT 'strict' AS match_rule, play_date, by_all AS times FROM plays
    UNION ALL SELECT 'title', play_date, by_title FROM plays
    UNION ALL SELECT 'title_artist_time', play_date, by_title * by_name * by_time FROM plays
)
SELECT match_rule, play_date, count(*) AS plays, count(*) FILTER (times = 0) AS unmatched,
       count(*) FILTER (times > 1) AS multiplied, sum(times)::BIGINT AS fact_rows,
       max(times) AS max_multiplicity
FROM ruled
GROUP BY ALL
