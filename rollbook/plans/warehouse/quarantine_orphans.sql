-- Each row that leads to a missing parent, with the fewest references between it and a row that lacks one.
WITH RECURSIVE pointers(table_name, row_id, parent_table, parent_id) AS (
    SELECT 'course', id, 'course', prerequisite_course_id FROM course
    UNION ALL SELECT 'course', id, 'professor', professor_id FROM course
    UNION ALL SELECT 'registration', id, 'student', student_id FROM registration
    UNION ALL SELECT 'registration', id, 'course', course_id FROM registration
    UNION ALL SELECT 'exam', id, 'course', course_id FROM exam
    UNION ALL SELECT 'exam_results', id, 'registration', registration_id FROM exam_results
    UNION ALL SELECT 'student_warning', id, 'student', student_id FROM student_warning
), parents(parent_table, parent_id) AS (
    SELECT 'course', id FROM course
    UNION ALL SELECT 'professor', id FROM professor
    UNION ALL SELECT 'student', id FROM student
    UNION ALL SELECT 'registration', id FROM registration
), set_aside AS (
    SELECT table_name, row_id, 0 AS distance, [table_name || row_id] AS visited
    FROM pointers ANTI JOIN parents USING (parent_table, parent_id)
    WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT child.table_name, child.row_id, distance + 1, list_append(visited, child.table_name || child.row_id)
    FROM set_aside
    JOIN pointers AS child ON child.parent_table = set_aside.table_name AND child.parent_id = set_aside.row_id
    WHERE NOT list_contains(visited, child.table_name || child.row_id)
)
SELECT table_name, row_id, min(distance) AS distance FROM set_aside GROUP BY table_name, row_id
