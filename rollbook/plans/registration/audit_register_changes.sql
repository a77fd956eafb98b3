-- The numbered audit row of each submitted insert and delete.
WITH changes AS (
    SELECT DISTINCT *, concat('STUDENT ID = ', student_id, ' ,COURCE ID = ', course_id) AS payload
    FROM register_changes WHERE op IN ('INSERT', 'DELETE')
)
SELECT change_id, row_number() OVER (ORDER BY change_id) AS id, 'Register' AS table_name,
    CASE op WHEN 'INSERT' THEN 'INSERTING' ELSE 'DELETING' END AS operation,
    CASE op WHEN 'DELETE' THEN payload END AS old_data,
    CASE op WHEN 'INSERT' THEN payload END AS new_data,
    change_ts AS audit_ts
FROM changes
