-- Each course with every stored course that it requires, found link by link.
WITH RECURSIVE walk AS (
    SELECT id AS course_id, prerequisite_course_id AS upcoming, []::BIGINT[] AS reached FROM course
    UNION ALL
    SELECT course_id, prerequisite_course_id, list_append(reached, id)
    FROM walk JOIN course ON id = upcoming
    WHERE NOT list_contains(reached, id)
)
SELECT course_id, reached[-1] AS required_course_id, len(reached)::INT AS distance FROM walk WHERE len(reached) > 0
