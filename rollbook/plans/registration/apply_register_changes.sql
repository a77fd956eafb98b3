-- The registration table after the whole feed, with the origin of each row.
WITH sound AS (
    SELECT DISTINCT * FROM register_changes
    WHERE (student_id IS NULL OR student_id IN (SELECT id FROM student))
      AND (course_id IS NULL OR course_id IN (SELECT id FROM course))
), survivors AS (
    SELECT * FROM registration
    WHERE EXISTS (SELECT 1 FROM exam_results WHERE registration_id = registration.id)
       OR NOT EXISTS (SELECT 1 FROM register_changes WHERE op = 'DELETE' AND registration_id = registration.id)
), updates AS (
    SELECT * FROM sound WHERE op = 'UPDATE'
    QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY change_id DESC) = 1
)
SELECT id, student_id, course_id, 'KEPT' AS origin FROM survivors ANTI JOIN updates ON registration_id = id
UNION ALL
SELECT id, updates.student_id, updates.course_id, 'UPDATED' FROM survivors JOIN updates ON registration_id = id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM registration) + row_number() OVER (ORDER BY change_id),
    student_id, course_id, 'INSERTED'
FROM sound JOIN course ON course.id = sound.course_id
WHERE op = 'INSERT' AND (prerequisite_course_id IS NULL OR EXISTS (
    SELECT 1 FROM registration AS earlier JOIN exam_results ON exam_results.registration_id = earlier.id
    WHERE earlier.student_id = sound.student_id AND earlier.course_id = prerequisite_course_id AND status = 'PASS'
))
