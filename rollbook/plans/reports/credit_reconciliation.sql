-- Each student's recorded credits against the hours of the courses that they passed.
WITH passed AS (
    SELECT DISTINCT student_id, course_id, credit_hours
    FROM registration JOIN course ON course.id = course_id
    WHERE registration.id IN (SELECT registration_id FROM exam_results WHERE status = 'PASS')
)
SELECT id AS student_id, total_credits, count(course_id) AS passed_courses,
    coalesce(sum(credit_hours), 0)::BIGINT AS earned_credits, total_credits - earned_credits AS difference
FROM student LEFT JOIN passed ON passed.student_id = id
GROUP BY id, total_credits
