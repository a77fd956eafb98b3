-- The text of the compulsory course's report.
WITH results AS (
    SELECT * FROM exam_results JOIN registration ON registration.id = registration_id AND course_id = 3
)
SELECT 0 AS section, '3STUDENT_ID GRADE STATE' AS line
UNION ALL
SELECT 1, concat(student_id, repeat(' ', 9), coalesce(nullif(grade, ''), score::VARCHAR), repeat(' ', 6), status)
FROM results
UNION ALL
SELECT 2, concat('THE NUMBER OF STUDENTS HOW PASS = ', count(*)) FROM results WHERE status = 'PASS'
UNION ALL
SELECT 3, concat('THE NUMBER OF STUDENTS HOW FAIL = ', count(*)) FROM results WHERE status IS DISTINCT FROM 'PASS'
