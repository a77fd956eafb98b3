-- Every exam of a stored course.
SELECT name AS course_name, exam_date, exam_type FROM course JOIN exam ON course_id = course.id
