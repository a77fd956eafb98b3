-- The days on which a student has exams of several courses.
SELECT student_id, exam_date::DATE AS exam_day, count(DISTINCT course_id) AS course_count,
    count(DISTINCT exam.id) AS exam_count,
    count(DISTINCT (course_id, exam_date)) > count(DISTINCT exam_date) AS same_time
FROM registration JOIN exam USING (course_id)
WHERE student_id IS NOT NULL
GROUP BY student_id, exam_day
HAVING course_count >= 2
