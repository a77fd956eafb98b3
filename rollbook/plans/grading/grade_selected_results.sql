-- The old and new grade of each result that the corrections name.
SELECT DISTINCT result_id, id IS NOT NULL AS result_exists, stored.score, grade AS old_grade,
    CASE
        WHEN id IS NULL THEN NULL
        WHEN stored.score < 50 THEN 'F' WHEN stored.score < 60 THEN 'C' WHEN stored.score < 70 THEN 'D'
        WHEN stored.score < 80 THEN 'B' WHEN stored.score < 90 THEN 'B+' ELSE 'A+'
    END AS new_grade
FROM score_updates LEFT JOIN exam_results AS stored ON id = result_id
WHERE result_id IS NOT NULL
