-- The stored registrations whose student has not passed the prerequisite.
SELECT gated.id AS registration_id, gated.student_id, gated.course_id, prerequisite_course_id,
    CASE WHEN count(attempt.id) = 0 THEN 'NEVER_REGISTERED' WHEN count(exam_results.id) = 0 THEN 'NO_RESULT'
         ELSE 'NOT_PASSED' END AS reason
FROM registration AS gated
JOIN course ON course.id = gated.course_id AND prerequisite_course_id IS NOT NULL
LEFT JOIN registration AS attempt
    ON attempt.student_id = gated.student_id AND attempt.course_id = prerequisite_course_id
LEFT JOIN exam_results ON exam_results.registration_id = attempt.id
GROUP BY gated.id, gated.student_id, gated.course_id, prerequisite_course_id
HAVING count(*) FILTER (status = 'PASS') = 0
