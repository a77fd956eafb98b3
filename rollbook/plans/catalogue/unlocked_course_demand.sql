-- The students who have passed each course's prerequisite, and those of them who have not registered for it.
WITH passed AS (
    SELECT * FROM registration WHERE id IN (SELECT registration_id FROM exam_results WHERE status = 'PASS')
)
SELECT course.id AS course_id, prerequisite_course_id, count(DISTINCT passed.student_id) AS eligible_count,
    count(DISTINCT passed.student_id) FILTER (taken.id IS NULL) AS unregistered_count
FROM course
LEFT JOIN passed ON passed.course_id = prerequisite_course_id
LEFT JOIN registration AS taken ON taken.student_id = passed.student_id AND taken.course_id = course.id
WHERE prerequisite_course_id IS NOT NULL
GROUP BY course.id, prerequisite_course_id
