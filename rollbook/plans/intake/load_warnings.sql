-- The uploaded warnings that a run at the default time stores.
SELECT line_id, (SELECT coalesce(max(id), 0) FROM student_warning) + row_number() OVER (ORDER BY line_id) AS id,
    student_id, nullif(warning_reason, '') AS warning_reason, TIMESTAMP '2025-01-01' AS warning_date
FROM (SELECT DISTINCT * FROM intake_rows WHERE target_table = 'student_warning' AND op = 'INSERT')
WHERE coalesce(strlen(warning_reason), 0) <= 255 AND (student_id IS NULL OR student_id IN (SELECT id FROM student))
