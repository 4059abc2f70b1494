WITH heard AS (
    SELECT DISTINCT session_id, artist
    FROM listen_log
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND artist IS NOT NULL
), members AS (
    SELECT *, count(DISTINCT session_id) OVER () AS n,
           count(*) OVER (PARTITION BY artist) / n AS fraction
    FROM heard
    QUALIFY count(*) OVER (PARTITION BY artist) >= 10
), sets AS (
    SELECT a.artist AS artist_1, b.artist AS artist_2, NULL::VARCHAR AS artist_3,
           count(*) AS baskets, min(a.n) AS n, min(a.fraction * b.fraction) AS by_chance
    FROM members a JOIN members b ON a.session_id = b.session_id AND a.artist < b.artist
    GROUP BY 1, 2
    UNION ALL
    SELECT a.artist, b.artist, c.artist, count(*), min(a.n),
           min(a.fraction * b.fraction * c.fraction)
    FROM members a
    JOIN members b ON a.session_id = b.session_id AND a.artist < b.artist
    JOIN members c ON b.session_id = c.session_id AND b.artist < c.artist
    GROUP BY 1, 2, 3
)
SELECT artist_1, artist_2, artist_3, baskets, baskets / n / by_chance AS lift
FROM sets
WHERE baskets >= 10 AND baskets * 5000 >= n
