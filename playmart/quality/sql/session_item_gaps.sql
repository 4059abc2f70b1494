WITH items AS (
    SELECT DISTINCT session_id, item_in_session AS item
    FROM listen_log
    WHERE session_id IS NOT NULL AND item_in_session >= 0
), paired AS (
    SELECT *, lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) AS item_before FROM items
)
SELECT session_id, item_before + 1 AS first_missing, item - 1 AS last_missing,
       item - 1 - item_before AS missing_items
FROM paired
WHERE item - 1 > item_before
