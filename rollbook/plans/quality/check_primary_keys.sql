-- The ids that uploaded students and courses could not be stored under.
WITH claims AS (
    SELECT line_id, target_table, student_id AS id, student_id IN (SELECT id FROM student) AS is_stored
    FROM intake_rows WHERE op = 'INSERT' AND target_table = 'student' AND student_id IS NOT NULL
    UNION
    SELECT line_id, target_table, course_id, coalesce(course_id IN (SELECT id FROM course), false)
    FROM intake_rows WHERE op = 'INSERT' AND target_table = 'course'
)
SELECT target_table, id, is_stored, count(*) AS line_count, min(line_id) AS first_line_id
FROM claims
GROUP BY target_table, id, is_stored
HAVING line_count > 1 OR is_stored OR id IS NULL
