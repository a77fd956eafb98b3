-- The outcome of each request to delete a registration, and the audited values of the deleted row.
WITH judged AS (
    SELECT change_id, request.registration_id, student_id, course_id,
        CASE
            WHEN registration.id IS NULL THEN 'NOT_FOUND'
            WHEN registration.id IN (SELECT registration_id FROM exam_results) THEN 'HAS_RESULTS'
            WHEN row_number() OVER (PARTITION BY registration.id ORDER BY change_id) > 1 THEN 'NOT_FOUND'
            ELSE 'DELETED'
        END AS outcome
    FROM (SELECT DISTINCT change_id, registration_id FROM register_changes WHERE op = 'DELETE') AS request
    LEFT JOIN registration ON registration.id = request.registration_id
)
SELECT change_id, registration_id, outcome,
    CASE WHEN outcome = 'DELETED' THEN concat('STUDENT ID = ', student_id, ' ,COURCE ID = ', course_id) END AS old_data
FROM judged
