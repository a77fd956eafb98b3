-- The courses on circles of prerequisites, found link by link.
WITH RECURSIVE walk AS (
    SELECT id AS course_id, prerequisite_course_id AS upcoming, [id] AS path FROM course
    UNION ALL
    SELECT course_id, prerequisite_course_id, list_append(path, id)
    FROM walk JOIN course ON id = upcoming
    WHERE NOT list_contains(path, id)
), visits AS (
    SELECT path[-1] AS course_id, count(*) AS visitors FROM walk GROUP BY 1
)
SELECT course_id, list_min(path) AS cycle_id, len(path)::INT AS cycle_length, visitors - len(path) AS locked_count
FROM walk JOIN visits USING (course_id)
WHERE upcoming = course_id
