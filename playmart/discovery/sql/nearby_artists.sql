WITH points AS (
    SELECT DISTINCT ON (artist_id)
           artist_id, radians(artist_latitude) AS lat, radians(artist_longitude) AS lon
    FROM song_catalog
    WHERE artist_id IS NOT NULL
      AND artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    ORDER BY arrival_no
), measured AS (
    SELECT a.artist_id, b.artist_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM points a
    JOIN points b ON b.lat BETWEEN a.lat - 26 / 6371 AND a.lat + 26 / 6371
    WHERE a.artist_id <> b.artist_id
)
SELECT artist_id,
       row_number() OVER (
           PARTITION BY artist_id ORDER BY round(distance_km * 1000), neighbour_id)::INT AS position,
       neighbour_id, distance_km
FROM measured
WHERE distance_km <= 25
QUALIFY position <= 5
