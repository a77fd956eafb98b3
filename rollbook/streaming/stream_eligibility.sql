-- The verdict on each request to register, once the whole stream has arrived.
SELECT DISTINCT change_id, request.student_id, request.course_id,
    CASE
        WHEN course.id IS NULL THEN 'COURSE_NOT_FOUND'
        WHEN prerequisite_course_id IS NULL OR passed.id IS NOT NULL THEN 'ELIGIBLE'
        ELSE 'PREREQUISITE_NOT_MET'
    END AS verdict
FROM register_changes AS request
LEFT JOIN course ON course.id = request.course_id
LEFT JOIN (
    SELECT * FROM registration WHERE id IN (SELECT registration_id FROM exam_results WHERE status = 'PASS')
) AS passed ON passed.student_id = request.student_id AND passed.course_id = prerequisite_course_id
WHERE op = 'INSERT'
