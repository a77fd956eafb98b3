-- The courses that stand before each refused request, found link by link.
WITH RECURSIVE passed AS (
    SELECT DISTINCT student_id, course_id FROM registration
    WHERE id IN (SELECT registration_id FROM exam_results WHERE status = 'PASS')
), walk AS (
    SELECT DISTINCT change_id, student_id, prerequisite_course_id AS upcoming, []::BIGINT[] AS missing, true AS known
    FROM register_changes JOIN course ON id = course_id
    WHERE op = 'INSERT'
    UNION ALL
    SELECT change_id, student_id, prerequisite_course_id, list_append(missing, upcoming), id IS NOT NULL
    FROM walk LEFT JOIN course ON id = upcoming
    WHERE upcoming IS NOT NULL AND NOT list_contains(missing, upcoming)
      AND NOT EXISTS (SELECT 1 FROM passed WHERE passed.student_id = walk.student_id AND course_id = upcoming)
)
SELECT change_id, len(missing)::INT AS missing_count,
    CASE WHEN known AND (upcoming IS NULL OR NOT list_contains(missing, upcoming)) THEN missing[-1] END
        AS start_course_id
FROM walk
WHERE len(missing) > 0
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY len(missing) DESC) = 1
