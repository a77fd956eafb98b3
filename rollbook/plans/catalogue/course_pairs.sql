-- The pairs of courses with at least five students in common.
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS class_size
    FROM (SELECT DISTINCT student_id, course_id FROM registration WHERE student_id IS NOT NULL)
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_count,
    count(*) / (a.class_size + b.class_size - count(*)) AS overlap
FROM taken AS a JOIN taken AS b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.class_size, b.class_size
HAVING count(*) >= 5
