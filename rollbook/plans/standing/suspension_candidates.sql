-- The students with at least three warnings.
SELECT student_id, academic_status AS old_status, max(warning_date) AS old_date
FROM student JOIN student_warning ON student_id = student.id
GROUP BY student_id, academic_status
HAVING count(*) >= 3
