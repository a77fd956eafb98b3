-- The old and new score of each corrected result, once the whole stream has arrived.
WITH sound_batches AS (
    SELECT batch_id FROM score_updates LEFT JOIN exam_results ON id = result_id
    GROUP BY batch_id HAVING count(id) = count(*)
)
SELECT result_id, exam_results.score AS old_score, score_updates.score AS new_score, seq AS applied_seq
FROM score_updates SEMI JOIN sound_batches USING (batch_id) JOIN exam_results ON id = result_id
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY seq DESC) = 1
