-- The score, status and outcome of each uploaded mark, and the id that it is stored under.
WITH places AS (
    SELECT *, unnest(generate_series(1, greatest(len(scores), len(statuses))))::INT AS list_position
    FROM (SELECT DISTINCT * FROM intake_rows WHERE target_table = 'exam_results' AND op = 'INSERT')
), marks AS (
    SELECT line_id, list_position, registration_id, nullif(scores[list_position], '') AS score_text,
        nullif(statuses[list_position], '') AS status,
        regexp_extract(scores[list_position], '^ *([+-]?)([0-9]{1,9})(?:\.([0-9]+))? *$', ['sign', 'whole', 'rest'])
            AS number
    FROM places
), parsed AS (
    SELECT *,
        (try_cast(number.whole AS INT) + coalesce(number.rest >= '5', false)::INT)
        * CASE number.sign WHEN '-' THEN -1 ELSE 1 END AS score
    FROM marks
), judged AS (
    SELECT line_id, list_position, score, status,
        CASE
            WHEN score_text IS NOT NULL AND score IS NULL THEN 'BAD_NUMBER'
            WHEN strlen(status) > 50 THEN 'TOO_LONG'
            WHEN registration_id IS NOT NULL AND registration_id NOT IN (SELECT id FROM registration)
                THEN 'REGISTRATION_NOT_FOUND'
            ELSE 'ACCEPTED'
        END AS outcome
    FROM parsed
)
SELECT *,
    CASE WHEN outcome = 'ACCEPTED' THEN
        (SELECT coalesce(max(id), 0) FROM exam_results)
        + row_number() OVER (PARTITION BY outcome ORDER BY line_id, list_position)
    END AS id
FROM judged
