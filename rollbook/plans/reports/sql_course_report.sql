-- The results of the compulsory course.
SELECT student_id, score, grade, status
FROM exam_results JOIN registration ON registration.id = registration_id AND course_id = 3
