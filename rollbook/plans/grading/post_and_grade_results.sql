-- The exam results once the sound uploaded marks have been added and graded.
WITH marks AS (
    SELECT line_id, place, registration_id, nullif(scores[place], '') AS typed, nullif(statuses[place], '') AS status
    FROM (SELECT DISTINCT * FROM intake_rows WHERE target_table = 'exam_results' AND op = 'INSERT'),
        unnest(generate_series(1, greatest(len(scores), len(statuses)))) AS places(place)
), posted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM exam_results) + row_number() OVER (ORDER BY line_id, place) AS id,
        registration_id, status,
        round(try_cast(regexp_extract(typed, '[+-]?[0-9]+(\.[0-9])?') AS DECIMAL(12, 1)))::INT AS score
    FROM marks
    WHERE coalesce(regexp_full_match(typed, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *'), true)
        AND coalesce(strlen(status) <= 50, true)
        AND (registration_id IS NULL OR registration_id IN (SELECT id FROM registration))
)
SELECT id, registration_id, score, grade, status, false AS is_new FROM exam_results
UNION ALL
SELECT id, registration_id, score,
    CASE WHEN score < 50 THEN 'F' WHEN score < 60 THEN 'C' WHEN score < 70 THEN 'D'
        WHEN score < 80 THEN 'B' WHEN score < 90 THEN 'B+' ELSE 'A+' END,
    status, true
FROM posted
