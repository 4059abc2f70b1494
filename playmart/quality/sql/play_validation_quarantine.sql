WITH checked AS (
    SELECT arrival_no, file_path, concat_ws(',',
        CASE WHEN ts IS NULL THEN 'no_time' END,
        CASE WHEN coalesce(user_id, '') = '' THEN 'no_user' END,
        CASE WHEN session_id IS NULL OR item_in_session IS NULL THEN 'no_session' END,
        CASE WHEN coalesce(song, '') = '' OR coalesce(artist, '') = '' THEN 'no_song' END,
        CASE WHEN length IS NULL OR NOT isfinite(length) OR length <= 0 THEN 'bad_length' END,
        CASE WHEN coalesce(level, '') NOT IN ('free', 'paid') THEN 'bad_level' END) AS reasons
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT * FROM checked WHERE reasons <> ''
