-- The stored students who have exactly the name of each uploaded one.
SELECT line_id, count(DISTINCT student.id) AS match_count, min(student.id) AS first_student_id,
    first(student.academic_status ORDER BY student.id) AS academic_status
FROM intake_rows LEFT JOIN student ON student.name = nullif(intake_rows.name, '')
WHERE target_table = 'student' AND op = 'INSERT'
GROUP BY line_id
