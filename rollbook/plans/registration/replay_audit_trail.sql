-- The spells of each student in each course. The changes between one delete and the next belong together.
WITH changes AS (
    SELECT *,
        count(*) FILTER (op = 'DELETE') OVER (
            PARTITION BY student_id, course_id ORDER BY change_ts, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS deletes_before
    FROM (SELECT DISTINCT * FROM register_changes WHERE op IN ('INSERT', 'DELETE'))
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND change_ts IS NOT NULL
)
SELECT student_id, course_id,
    row_number() OVER (PARTITION BY student_id, course_id ORDER BY deletes_before)::INT AS spell_no,
    min(change_ts) FILTER (op = 'INSERT') AS from_ts, min(change_ts) FILTER (op = 'DELETE') AS to_ts
FROM changes
GROUP BY student_id, course_id, deletes_before
HAVING from_ts IS NOT NULL OR deletes_before = 0
