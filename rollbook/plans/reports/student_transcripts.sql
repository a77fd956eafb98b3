-- Each course of each student, over all attempts.
WITH taken AS (
    SELECT student_id, course_id, course.name AS course_name, credit_hours,
        count(DISTINCT registration.id) AS attempt_count, count(exam_results.id) AS result_count,
        max(score) AS best_score, count(*) FILTER (status = 'PASS') > 0 AS passed
    FROM registration
    JOIN student ON student.id = student_id
    JOIN course ON course.id = course_id
    LEFT JOIN exam_results ON registration_id = registration.id
    GROUP BY ALL
)
SELECT * EXCLUDE (passed),
    CASE WHEN best_score >= 90 THEN 'A+' WHEN best_score >= 80 THEN 'B+' WHEN best_score >= 70 THEN 'B'
         WHEN best_score >= 60 THEN 'D' WHEN best_score >= 50 THEN 'C' WHEN best_score < 50 THEN 'F' END AS grade,
    passed
FROM taken
