-- Each column of each stored table, with the table's rows and how many of them leave the column empty.
WITH layout (table_name, names) AS (
    VALUES ('student', ['id', 'name', 'academic_status', 'total_credits']),
        ('professor', ['id', 'name', 'department']),
        ('course', ['id', 'name', 'credit_hours', 'prerequisite_course_id', 'professor_id']),
        ('registration', ['id', 'student_id', 'course_id']),
        ('exam', ['id', 'course_id', 'exam_date', 'exam_type']),
        ('exam_results', ['id', 'registration_id', 'score', 'grade', 'status']),
        ('student_warning', ['id', 'student_id', 'warning_reason', 'warning_date']),
        ('audit_trail', ['id', 'table_name', 'operation', 'old_data', 'new_data', 'audit_ts'])
), texts (table_name, cells) AS (
    SELECT 'student', [id::TEXT, name, academic_status, total_credits::TEXT] FROM student
    UNION ALL SELECT 'professor', [id::TEXT, name, department] FROM professor
    UNION ALL SELECT 'course', [id::TEXT, name, credit_hours::TEXT, prerequisite_course_id::TEXT, professor_id::TEXT]
    FROM course
    UNION ALL SELECT 'registration', [id::TEXT, student_id::TEXT, course_id::TEXT] FROM registration
    UNION ALL SELECT 'exam', [id::TEXT, course_id::TEXT, exam_date::TEXT, exam_type] FROM exam
    UNION ALL SELECT 'exam_results', [id::TEXT, registration_id::TEXT, score::TEXT, grade, status] FROM exam_results
    UNION ALL SELECT 'student_warning', [id::TEXT, student_id::TEXT, warning_reason, warning_date::TEXT]
    FROM student_warning
)
SELECT table_name, column_name, column_position, count(cells) AS row_count,
    count(cells) FILTER (coalesce(cells[column_position], '') = '') AS missing_count
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position FROM layout
)
LEFT JOIN texts USING (table_name)
GROUP BY table_name, column_name, column_position
