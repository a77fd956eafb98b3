-- The warnings after a run at the default time.
WITH failing AS (
    SELECT student_id, count(*) FILTER (status = 'FAIL') AS fails
    FROM registration JOIN exam_results ON registration_id = registration.id
    GROUP BY student_id HAVING fails >= 2
)
SELECT *, false AS is_new FROM student_warning
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM student_warning) + row_number() OVER (ORDER BY student_id NULLS LAST),
    student_id, format('fail in{}course', fails), TIMESTAMP '2025-01-01', true
FROM failing
