-- The students after a suspension run.
WITH marked AS (
    SELECT *, (SELECT count(*) FROM student_warning WHERE student_id = student.id) >= 3 AS audited FROM student
)
SELECT * REPLACE (CASE WHEN audited THEN 'Suspended' ELSE academic_status END AS academic_status) FROM marked
