-- Each key that a pending update or delete names, and the stored rows that it hits.
WITH changes AS (
    SELECT 'registration' AS table_name, registration_id AS key_id, change_id AS change
    FROM register_changes WHERE op IN ('UPDATE', 'DELETE')
    UNION
    SELECT 'exam_results', result_id, seq FROM score_updates
    UNION
    SELECT target_table, CASE target_table WHEN 'student' THEN student_id ELSE course_id END, line_id
    FROM intake_rows WHERE op IN ('UPDATE', 'DELETE') AND target_table IN ('student', 'course')
), held AS (
    SELECT 'registration' AS holder, id FROM registration
    UNION ALL SELECT 'exam_results', id FROM exam_results
    UNION ALL SELECT 'student', id FROM student
    UNION ALL SELECT 'course', id FROM course
)
SELECT table_name, key_id, count(*) AS change_count, count(DISTINCT id) AS rows_hit
FROM changes LEFT JOIN held ON holder = table_name AND id = key_id
GROUP BY table_name, key_id
