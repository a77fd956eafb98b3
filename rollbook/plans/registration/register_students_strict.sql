-- Whether each transaction of requests commits, or else its first fault.
WITH judged AS (
    SELECT DISTINCT change_id, txn_id,
        CASE
            WHEN course.id IS NULL THEN 'COURSE_NOT_FOUND'
            WHEN prerequisite_course_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM registration AS earlier JOIN exam_results ON exam_results.registration_id = earlier.id
                WHERE earlier.student_id = request.student_id AND earlier.course_id = prerequisite_course_id
                  AND status = 'PASS'
            ) THEN 'PREREQUISITE_NOT_MET'
            WHEN student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student) THEN 'STUDENT_NOT_FOUND'
        END AS reason
    FROM register_changes AS request LEFT JOIN course ON course.id = request.course_id
    WHERE op = 'INSERT'
)
SELECT txn_id, count(*) AS request_count, count(reason) = 0 AS committed,
    min(change_id) FILTER (reason IS NOT NULL) AS failed_change_id,
    first(reason ORDER BY change_id) FILTER (reason IS NOT NULL) AS fault
FROM judged
GROUP BY txn_id
