-- The exam results after the batches that commit.
WITH sound_batches AS (
    SELECT batch_id FROM score_updates LEFT JOIN exam_results ON id = result_id
    GROUP BY batch_id HAVING count(id) = count(*)
), winners AS (
    SELECT * FROM score_updates SEMI JOIN sound_batches USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY seq DESC) = 1
)
SELECT id, registration_id, CASE WHEN seq IS NULL THEN exam_results.score ELSE winners.score END AS score,
    grade, status, seq AS applied_seq
FROM exam_results LEFT JOIN winners ON result_id = id
