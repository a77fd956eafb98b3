-- Each student's standing after corrections, grading, warnings and suspensions.
WITH sound_batches AS (
    SELECT batch_id FROM score_updates LEFT JOIN exam_results ON id = result_id
    GROUP BY batch_id HAVING count(id) = count(*)
), winners AS (
    SELECT * FROM score_updates SEMI JOIN sound_batches USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY seq DESC) = 1
), results AS (
    SELECT student_id, status, seq, CASE WHEN seq IS NULL THEN exam_results.score ELSE winners.score END AS score
    FROM exam_results
    JOIN registration ON registration.id = registration_id
    LEFT JOIN winners ON result_id = exam_results.id
), counted AS (
    SELECT id AS student_id, academic_status,
        (SELECT count(*) FROM student_warning WHERE student_id = student.id)
        + (SELECT count(*) >= 2 FROM results WHERE student_id = student.id AND status = 'FAIL')::INT AS warning_count,
        (SELECT count(*) FROM results WHERE student_id = student.id AND score < 50) AS f_count,
        (SELECT count(seq) FROM results WHERE student_id = student.id) AS corrected_count
    FROM student
)
SELECT * REPLACE (CASE WHEN warning_count >= 3 THEN 'Suspended' ELSE academic_status END AS academic_status)
FROM counted
