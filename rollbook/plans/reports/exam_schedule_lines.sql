-- The text of the exam schedule.
WITH details AS (
    SELECT 1 AS section,
        concat(name, repeat(' ', 9), strftime(exam_date, '%Y-%m-%d'), repeat(' ', 4), exam_type) AS line
    FROM course JOIN exam ON course_id = course.id
)
SELECT * FROM details
UNION ALL
SELECT 0, CASE WHEN EXISTS (FROM details) THEN 'CourseName ExamDate ExamType' ELSE 'NO EXAMS SCHEDUALED' END
