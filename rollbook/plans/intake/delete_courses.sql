-- What depends on each course that is to be deleted, and the outcome.
SELECT course_id,
    (SELECT count(*) FROM registration WHERE course_id = wanted.course_id) AS registration_count,
    (SELECT count(*) FROM exam WHERE course_id = wanted.course_id) AS exam_count,
    (SELECT count(*) FROM course WHERE prerequisite_course_id = course_id AND id <> course_id) AS dependent_count,
    CASE
        WHEN course_id NOT IN (SELECT id FROM course) THEN 'NOT_FOUND'
        WHEN course_id IN (SELECT course_id FROM registration UNION SELECT course_id FROM exam)
          OR course_id IN (SELECT prerequisite_course_id FROM course WHERE id <> prerequisite_course_id) THEN 'REFUSED'
        ELSE 'DELETED'
    END AS outcome
FROM (SELECT DISTINCT course_id FROM intake_rows WHERE target_table = 'course' AND op = 'DELETE') AS wanted
WHERE course_id IS NOT NULL
