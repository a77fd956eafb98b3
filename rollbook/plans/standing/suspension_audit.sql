-- The audit rows of a first suspension run at the default time.
SELECT student_id, 4 + row_number() OVER (ORDER BY student_id) AS id, 'Student' AS table_name,
    'UPDATE' AS operation, strftime(max(warning_date), '%Y-%m-%d') AS old_data,
    '2025-01-01 00:00:00.000000' AS new_data, TIMESTAMP '2025-01-01' AS audit_ts
FROM student_warning
WHERE student_id IN (SELECT id FROM student)
GROUP BY student_id
HAVING count(*) >= 3
