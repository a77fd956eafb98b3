-- The verdict on each request to register.
SELECT DISTINCT change_id, student_id, course_id,
    CASE
        WHEN course.id IS NULL THEN 'COURSE_NOT_FOUND'
        WHEN prerequisite_course_id IS NULL OR EXISTS (
            SELECT 1 FROM registration AS earlier JOIN exam_results ON exam_results.registration_id = earlier.id
            WHERE earlier.student_id = request.student_id AND earlier.course_id = prerequisite_course_id
              AND status = 'PASS'
        ) THEN 'ELIGIBLE'
        ELSE 'PREREQUISITE_NOT_MET'
    END AS verdict
FROM register_changes AS request LEFT JOIN course ON course.id = request.course_id
WHERE op = 'INSERT'
