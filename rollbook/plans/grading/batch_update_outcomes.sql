-- Whether each batch of corrections commits, and which update stops it.
WITH updates AS (
    SELECT DISTINCT seq, batch_id, NOT EXISTS (SELECT 1 FROM exam_results WHERE id = result_id) AS misses
    FROM score_updates
)
SELECT batch_id, count(*) AS update_count, count(*) FILTER (misses) AS missing_count,
    min(seq) FILTER (misses) AS first_missing_seq, NOT bool_or(misses) AS committed,
    CASE WHEN bool_or(misses) THEN 'We are rolling back' ELSE 'committed successfully' END AS message
FROM updates
GROUP BY batch_id
