-- The text of every course's report.
WITH results AS (
    SELECT course_id, student_id, score, grade, status
    FROM exam_results JOIN registration ON registration.id = registration_id
    WHERE course_id IN (SELECT id FROM course)
)
SELECT id AS course_id, 0 AS section, concat(id, 'STUDENT_ID GRADE STATE') AS line FROM course
UNION ALL
SELECT course_id, 1,
    concat(student_id, repeat(' ', 9), coalesce(nullif(grade, ''), score::VARCHAR), repeat(' ', 6), status)
FROM results
UNION ALL
SELECT id, 2, concat('THE NUMBER OF STUDENTS HOW PASS = ',
    (SELECT count(*) FROM results WHERE course_id = course.id AND status = 'PASS'))
FROM course
UNION ALL
SELECT id, 3, concat('THE NUMBER OF STUDENTS HOW FAIL = ',
    (SELECT count(*) FROM results WHERE course_id = course.id AND status IS DISTINCT FROM 'PASS'))
FROM course
