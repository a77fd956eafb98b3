-- Each course's inserts and deletes by day, and its size if all so far had been granted.
WITH changes AS (
    SELECT DISTINCT change_id, op, course_id, change_ts::DATE AS change_day FROM register_changes
    WHERE op IN ('INSERT', 'DELETE') AND course_id IS NOT NULL AND change_ts IS NOT NULL
), days AS (
    SELECT course_id, change_day,
        count(*) FILTER (op = 'INSERT') AS insert_count, count(*) FILTER (op = 'DELETE') AS delete_count
    FROM changes GROUP BY course_id, change_day
)
SELECT *,
    (SELECT count(*) FROM registration WHERE course_id = days.course_id)
    + (SELECT sum(insert_count - delete_count)::BIGINT FROM days AS so_far
       WHERE so_far.course_id = days.course_id AND so_far.change_day <= days.change_day) AS projected_count
FROM days
