-- How the batches that commit would move each course's scores and letters.
WITH sound_batches AS (
    SELECT batch_id FROM score_updates LEFT JOIN exam_results ON id = result_id
    GROUP BY batch_id HAVING count(id) = count(*)
), corrected AS (
    SELECT registration_id, exam_results.score AS was, score_updates.score AS now
    FROM score_updates SEMI JOIN sound_batches USING (batch_id) JOIN exam_results ON id = result_id
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY seq DESC) = 1
)
SELECT course_id, count(*) AS corrected_count,
    -- From 40 to 99 each ten points have their own letter, and a missing score has the top one.
    count(*) FILTER (
        least(greatest(coalesce(was, 99), 40), 99) // 10 <> least(greatest(coalesce(now, 99), 40), 99) // 10
    ) AS letter_change_count,
    count(*) FILTER (was < 50 AND now >= 50) AS lifted_count,
    avg(now::DOUBLE - was) AS mean_shift
FROM corrected JOIN registration ON id = registration_id
GROUP BY course_id
