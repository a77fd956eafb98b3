-- How each course's chain of prerequisites ends, found link by link.
WITH RECURSIVE walk AS (
    SELECT id AS course_id, prerequisite_course_id AS upcoming, [id] AS path, 0::BIGINT AS hours FROM course
    UNION ALL
    SELECT course_id, prerequisite_course_id, list_append(path, id), hours + credit_hours
    FROM walk JOIN course ON id = upcoming
    WHERE NOT list_contains(path, id)
)
SELECT course_id,
    CASE WHEN upcoming IS NULL THEN 'OPEN' WHEN list_contains(path, upcoming) THEN 'CIRCULAR' ELSE 'BROKEN' END
        AS chain_end,
    CASE WHEN upcoming IS NULL THEN (len(path) - 1)::INT END AS course_level,
    CASE WHEN upcoming IS NULL THEN path[-1] END AS entry_course_id,
    CASE WHEN upcoming IS NULL THEN hours END AS prior_credit_hours
FROM walk
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY len(path) DESC) = 1
