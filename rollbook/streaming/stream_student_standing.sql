-- Every student once all results and warnings have arrived.
WITH counted AS (
    SELECT student.*,
        (
            SELECT count(*) >= 2 FROM exam_results JOIN registration ON registration.id = registration_id
            WHERE status = 'FAIL' AND student_id = student.id
        ) AS warned,
        (SELECT count(*) FROM student_warning WHERE student_id = student.id) AS arrived
    FROM student
)
SELECT id, name, CASE WHEN arrived + warned::INT >= 3 THEN 'Suspended' ELSE academic_status END AS academic_status,
    total_credits, arrived + warned::INT AS warning_count, warned, arrived + warned::INT >= 3 AS audited
FROM counted
