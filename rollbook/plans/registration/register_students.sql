-- The outcome of each request to register, and the id of the row that it adds.
WITH judged AS (
    SELECT DISTINCT change_id, student_id, course_id,
        CASE
            WHEN course.id IS NULL THEN 'COURSE_NOT_FOUND'
            WHEN prerequisite_course_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM registration AS earlier JOIN exam_results ON exam_results.registration_id = earlier.id
                WHERE earlier.student_id = request.student_id AND earlier.course_id = prerequisite_course_id
                  AND status = 'PASS'
            ) THEN 'PREREQUISITE_NOT_MET'
            WHEN student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student) THEN 'STUDENT_NOT_FOUND'
            ELSE 'ACCEPTED'
        END AS outcome
    FROM register_changes AS request LEFT JOIN course ON course.id = request.course_id
    WHERE op = 'INSERT'
)
SELECT *,
    CASE WHEN outcome = 'ACCEPTED' THEN
        (SELECT coalesce(max(id), 0) FROM registration) + row_number() OVER (PARTITION BY outcome ORDER BY change_id)
    END AS registration_id
FROM judged
