-- The foreign keys of stored rows whose parent is missing.
WITH links (child_table, column_name, row_id, parent_table, missing_id) AS (
    SELECT 'course', 'prerequisite_course_id', id, 'course', prerequisite_course_id FROM course
    UNION ALL SELECT 'course', 'professor_id', id, 'professor', professor_id FROM course
    UNION ALL SELECT 'registration', 'student_id', id, 'student', student_id FROM registration
    UNION ALL SELECT 'registration', 'course_id', id, 'course', course_id FROM registration
    UNION ALL SELECT 'exam', 'course_id', id, 'course', course_id FROM exam
    UNION ALL SELECT 'exam_results', 'registration_id', id, 'registration', registration_id FROM exam_results
    UNION ALL SELECT 'student_warning', 'student_id', id, 'student', student_id FROM student_warning
), held AS (
    SELECT 'course' AS holder, id FROM course
    UNION ALL SELECT 'professor', id FROM professor
    UNION ALL SELECT 'student', id FROM student
    UNION ALL SELECT 'registration', id FROM registration
)
SELECT * FROM links
WHERE missing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held WHERE holder = parent_table AND id = missing_id)
