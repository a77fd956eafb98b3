-- Every result of a registration that names a course.
SELECT course_id, exam_results.id AS result_id, student_id, score, grade, status
FROM exam_results JOIN registration ON registration.id = registration_id AND course_id IS NOT NULL
