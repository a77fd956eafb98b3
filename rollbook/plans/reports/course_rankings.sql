-- Each student's rank in each course by best score.
SELECT course_id, student_id, max(score) AS best_score,
    rank() OVER (PARTITION BY course_id ORDER BY max(score) DESC) AS class_rank,
    count(*) OVER (PARTITION BY course_id) AS class_size
FROM exam_results JOIN registration ON registration.id = registration_id
WHERE score IS NOT NULL AND course_id IS NOT NULL AND student_id IS NOT NULL
GROUP BY course_id, student_id
