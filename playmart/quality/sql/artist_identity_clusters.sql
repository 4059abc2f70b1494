WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog
    WHERE artist_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.artist_id AS here, b.artist_id AS there FROM names a JOIN names b USING (name)
), reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT artist_id, there FROM reached JOIN links ON here = other
)
SELECT artist_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reached
GROUP BY artist_id
