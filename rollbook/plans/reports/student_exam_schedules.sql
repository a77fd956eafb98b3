-- The text of each student's schedule from the default run time on.
WITH details AS (
    SELECT DISTINCT student_id, exam.id,
        concat(course.name, repeat(' ', 9), strftime(exam_date, '%Y-%m-%d'), repeat(' ', 4), exam_type) AS line
    FROM registration
    JOIN student ON student.id = student_id
    JOIN course ON course.id = registration.course_id
    JOIN exam ON exam.course_id = course.id
    WHERE exam_date >= TIMESTAMP '2025-01-01'
)
SELECT student_id, 1 AS section, line FROM details
UNION ALL
SELECT id, 0,
    CASE WHEN id IN (SELECT student_id FROM details) THEN 'CourseName ExamDate ExamType' ELSE 'NO EXAMS SCHEDUALED' END
FROM student
