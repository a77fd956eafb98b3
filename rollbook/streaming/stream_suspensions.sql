-- The suspended students, once the whole stream has arrived.
SELECT student_id, academic_status AS old_status, 'Suspended' AS new_status, count(*) AS warning_count,
    list(warning_date ORDER BY warning_date)[3] AS third_warning_date, max(warning_date) AS last_warning_date
FROM student JOIN student_warning ON student_id = student.id
GROUP BY student_id, academic_status
HAVING count(*) >= 3
