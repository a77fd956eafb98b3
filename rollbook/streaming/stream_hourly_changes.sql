-- The changes of each kind by course and hour, once the whole stream has arrived.
SELECT course_id, date_trunc('hour', change_ts) AS hour_start,
    count(DISTINCT change_id) FILTER (op = 'INSERT') AS insert_count,
    count(DISTINCT change_id) FILTER (op = 'DELETE') AS delete_count,
    count(DISTINCT change_id) FILTER (op = 'UPDATE') AS update_count
FROM register_changes
WHERE op IN ('INSERT', 'DELETE', 'UPDATE') AND change_ts IS NOT NULL
GROUP BY course_id, hour_start
