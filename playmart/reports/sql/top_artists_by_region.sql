WITH coded AS (
    SELECT artist, user_id,
           CASE WHEN contains(location, ', ') THEN list_filter(
               string_split(string_split(location, ', ')[-1], '-'), lambda code: code <> '')
           END AS codes
    FROM listen_log
    WHERE page = 'NextSong' AND artist IS NOT NULL AND user_id <> ''
), heard AS (
    SELECT unnest(CASE WHEN len(codes) > 0 THEN codes ELSE ['unknown'] END) AS region, artist, user_id
    FROM coded
), audiences AS (
    SELECT region, artist, count(DISTINCT user_id) AS listeners FROM heard GROUP BY ALL
), populations AS (
    SELECT region, count(DISTINCT user_id) AS population FROM heard GROUP BY ALL
)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY listeners DESC, artist)::INT AS position,
       artist, listeners, listeners / population AS reach
FROM audiences JOIN populations USING (region)
QUALIFY position <= 10
