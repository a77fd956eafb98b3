-- The outcome of each uploaded student, and the id that they are stored under.
WITH checked AS (
    SELECT DISTINCT line_id, student_id,
        CASE
            WHEN coalesce(name, '') = '' OR coalesce(academic_status, '') = '' OR total_credits IS NULL
                THEN 'MISSING_VALUE'
            WHEN strlen(name) > 255 OR strlen(academic_status) > 50 THEN 'TOO_LONG'
        END AS flaw
    FROM intake_rows WHERE target_table = 'student' AND op = 'INSERT'
), judged AS (
    SELECT line_id, student_id,
        CASE
            WHEN flaw IS NOT NULL THEN flaw
            WHEN student_id IN (SELECT id FROM student) OR EXISTS (
                SELECT 1 FROM checked AS earlier
                WHERE earlier.student_id = checked.student_id AND earlier.line_id < checked.line_id
                  AND earlier.flaw IS NULL
            ) THEN 'DUPLICATE_KEY'
            ELSE 'ACCEPTED'
        END AS outcome
    FROM checked
), used AS (
    SELECT id FROM student UNION ALL SELECT student_id FROM judged WHERE outcome = 'ACCEPTED'
)
SELECT line_id, outcome,
    CASE WHEN outcome = 'ACCEPTED' THEN coalesce(
        student_id,
        (SELECT coalesce(max(id), 0) FROM used) + row_number() OVER (PARTITION BY outcome, student_id ORDER BY line_id)
    ) END AS id
FROM judged
