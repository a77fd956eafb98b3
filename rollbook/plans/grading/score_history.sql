-- Every version of each corrected score.
WITH sound_batches AS (
    SELECT batch_id FROM score_updates LEFT JOIN exam_results ON id = result_id
    GROUP BY batch_id HAVING count(id) = count(*)
), updates AS (
    SELECT DISTINCT result_id, score, seq FROM score_updates SEMI JOIN sound_batches USING (batch_id)
), versions AS (
    SELECT * FROM updates
    UNION ALL
    SELECT id, score, NULL FROM exam_results WHERE id IN (SELECT result_id FROM updates)
)
SELECT result_id, (row_number() OVER in_order - 1)::INT AS version_no, score,
    seq AS from_seq, lead(seq) OVER in_order AS to_seq
FROM versions
WINDOW in_order AS (PARTITION BY result_id ORDER BY seq NULLS FIRST)
