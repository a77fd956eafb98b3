-- The students with at least two failed results.
SELECT student_id, count(*) FILTER (status = 'FAIL') AS fail_count
FROM registration JOIN exam_results ON registration_id = registration.id
GROUP BY student_id
HAVING fail_count >= 2
