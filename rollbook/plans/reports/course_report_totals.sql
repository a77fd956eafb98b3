-- Each course's passed results, and all its others.
SELECT course.id AS course_id, count(*) FILTER (status = 'PASS') AS pass_n,
    count(exam_results.id) FILTER (status IS DISTINCT FROM 'PASS') AS fail_n
FROM course
LEFT JOIN registration ON registration.course_id = course.id
LEFT JOIN exam_results ON registration_id = registration.id
GROUP BY course.id
