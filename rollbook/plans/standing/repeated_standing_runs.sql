-- Each student's standing after three runs of warnings and suspensions.
WITH failing AS (
    SELECT student_id, count(*) FILTER (status = 'FAIL') AS fails
    FROM registration JOIN exam_results ON registration_id = registration.id
    GROUP BY student_id HAVING fails >= 2
), after_run AS (
    SELECT id, academic_status, run,
        stored + CASE WHEN id IN (SELECT student_id FROM failing) THEN run ELSE 0 END AS warnings
    FROM (
        SELECT *, unnest([1, 2, 3]) AS run,
            (SELECT count(*) FROM student_warning WHERE student_id = student.id) AS stored
        FROM student
    )
)
SELECT id AS student_id, CASE WHEN max(warnings) >= 3 THEN 'Suspended' ELSE academic_status END AS academic_status,
    max(warnings) AS warning_count, count(*) FILTER (warnings >= 3) AS audit_count,
    min(run) FILTER (warnings >= 3) AS first_run
FROM after_run
GROUP BY id, after_run.academic_status
