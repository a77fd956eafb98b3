-- Each registration's old id, its place among all ids, and its number of results.
SELECT id AS old_id, row_number() OVER (ORDER BY id) AS new_id,
    (SELECT count(*) FROM exam_results WHERE registration_id = registration.id) AS result_count
FROM registration
