-- The courses after the uploaded updates.
WITH lines AS (
    SELECT DISTINCT * REPLACE (
        list_intersect(set_columns, ['name', 'credit_hours', 'prerequisite_course_id', 'professor_id']) AS set_columns
    )
    FROM intake_rows WHERE target_table = 'course' AND op = 'UPDATE' AND course_id IN (SELECT id FROM course)
), versions AS (
    SELECT course_id AS id, name, credit_hours, prerequisite_course_id, professor_id, line_id, set_columns
    FROM lines
    WHERE len(set_columns) > 0
      AND (NOT list_contains(set_columns, 'name') OR strlen(name) BETWEEN 1 AND 255)
      AND (NOT list_contains(set_columns, 'credit_hours') OR credit_hours IS NOT NULL)
      AND (NOT list_contains(set_columns, 'prerequisite_course_id') OR prerequisite_course_id IS NULL
           OR prerequisite_course_id IN (SELECT id FROM course))
      AND (NOT list_contains(set_columns, 'professor_id') OR professor_id IS NULL
           OR professor_id IN (SELECT id FROM professor))
    UNION ALL
    SELECT *, NULL, ['name', 'credit_hours', 'prerequisite_course_id', 'professor_id'] FROM course
)
SELECT id,
    last(name ORDER BY line_id NULLS FIRST) FILTER (list_contains(set_columns, 'name')) AS name,
    last(credit_hours ORDER BY line_id NULLS FIRST) FILTER (list_contains(set_columns, 'credit_hours')) AS credit_hours,
    last(prerequisite_course_id ORDER BY line_id NULLS FIRST)
        FILTER (list_contains(set_columns, 'prerequisite_course_id')) AS prerequisite_course_id,
    last(professor_id ORDER BY line_id NULLS FIRST) FILTER (list_contains(set_columns, 'professor_id')) AS professor_id,
    count(line_id) AS applied_lines
FROM versions
GROUP BY id
