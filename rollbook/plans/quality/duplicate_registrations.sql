-- Each repeated pair of student and course, and how many of its later rows have no results.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY id) AS attempt,
        EXISTS (SELECT 1 FROM exam_results WHERE registration_id = registration.id) AS examined
    FROM registration WHERE student_id IS NOT NULL AND course_id IS NOT NULL
)
SELECT student_id, course_id, count(*) AS registration_count, min(id) AS first_id, max(id) AS last_id,
    count(*) FILTER (attempt > 1 AND NOT examined) AS removable_count
FROM attempts
GROUP BY student_id, course_id
HAVING count(*) >= 2
