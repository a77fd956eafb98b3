-- The date and outcome of each uploaded exam, and the id that it is stored under.
WITH lines AS (
    SELECT DISTINCT line_id, course_id, exam_type, exam_date AS date_text,
        CASE WHEN regexp_full_match(exam_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND exam_date >= '0001'
             THEN try_strptime(exam_date, '%Y-%m-%d') END AS parsed
    FROM intake_rows WHERE target_table = 'exam' AND op = 'INSERT'
), judged AS (
    SELECT line_id, parsed AS exam_date,
        CASE
            WHEN coalesce(date_text, '') = '' OR coalesce(exam_type, '') = '' THEN 'MISSING_VALUE'
            WHEN parsed IS NULL THEN 'BAD_DATE'
            WHEN strlen(exam_type) > 50 THEN 'TOO_LONG'
            WHEN course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course) THEN 'COURSE_NOT_FOUND'
            ELSE 'ACCEPTED'
        END AS outcome
    FROM lines
)
SELECT *,
    CASE WHEN outcome = 'ACCEPTED' THEN
        (SELECT coalesce(max(id), 0) FROM exam) + row_number() OVER (PARTITION BY outcome ORDER BY line_id)
    END AS id
FROM judged
