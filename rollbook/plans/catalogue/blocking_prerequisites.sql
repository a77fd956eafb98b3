-- The twenty prerequisites with the most refused requests.
SELECT prerequisite_course_id, (row_number() OVER (ORDER BY count(*) DESC, prerequisite_course_id))::INT AS place,
    count(*) AS request_count, count(DISTINCT student_id) AS student_count, count(DISTINCT course_id) AS course_count
FROM (SELECT DISTINCT * FROM register_changes WHERE op = 'INSERT') AS request
JOIN course ON course.id = request.course_id AND prerequisite_course_id IS NOT NULL
WHERE NOT EXISTS (
    SELECT 1 FROM registration AS earlier JOIN exam_results ON exam_results.registration_id = earlier.id
    WHERE earlier.student_id = request.student_id AND earlier.course_id = prerequisite_course_id AND status = 'PASS'
)
GROUP BY prerequisite_course_id
QUALIFY place <= 20
