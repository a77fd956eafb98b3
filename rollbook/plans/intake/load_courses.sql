-- The defect of each uploaded course, and whether its upload commits.
WITH lines AS (
    SELECT DISTINCT * FROM intake_rows WHERE target_table = 'course' AND op = 'INSERT'
), judged AS (
    SELECT line_id, load_id, course_id,
        CASE
            WHEN course_id IS NULL OR coalesce(name, '') = '' OR credit_hours IS NULL THEN 'MISSING_VALUE'
            WHEN strlen(name) > 255 THEN 'TOO_LONG'
            WHEN course_id IN (SELECT id FROM course) OR count(*) OVER (PARTITION BY course_id) > 1
                THEN 'DUPLICATE_KEY'
            WHEN professor_id IS NOT NULL AND professor_id NOT IN (SELECT id FROM professor)
                THEN 'PROFESSOR_NOT_FOUND'
            WHEN prerequisite_course_id IS NOT NULL AND prerequisite_course_id NOT IN (SELECT id FROM course)
                AND NOT EXISTS (
                    SELECT 1 FROM lines AS other
                    WHERE other.load_id = lines.load_id AND other.course_id = lines.prerequisite_course_id
                ) THEN 'PREREQUISITE_NOT_FOUND'
        END AS defect
    FROM lines
)
SELECT *, count(defect) OVER (PARTITION BY load_id) = 0 AS committed FROM judged
