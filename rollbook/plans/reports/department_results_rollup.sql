-- Results by professor, by department and in total.
SELECT
    CASE grouping(department, professor_id) WHEN 0 THEN 'PROFESSOR' WHEN 1 THEN 'DEPARTMENT' ELSE 'TOTAL' END AS grain,
    department, professor_id, count(*) AS result_count, count(*) FILTER (status = 'PASS') AS pass_count,
    count(DISTINCT student_id) AS student_count, avg(score) AS mean_score
FROM exam_results
JOIN registration ON registration.id = registration_id
JOIN course ON course.id = course_id
JOIN professor ON professor.id = professor_id
GROUP BY ROLLUP (department, professor_id)
