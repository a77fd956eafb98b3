-- The audit row of each submitted insert and delete, once the whole stream has arrived.
SELECT change_id, 'Register' AS table_name, 'INSERTING' AS operation, NULL::VARCHAR AS old_data,
    concat('STUDENT ID = ', student_id, ' ,COURCE ID = ', course_id) AS new_data, change_ts AS audit_ts
FROM register_changes WHERE op = 'INSERT'
UNION
SELECT change_id, 'Register', 'DELETING', concat('STUDENT ID = ', student_id, ' ,COURCE ID = ', course_id),
    NULL, change_ts
FROM register_changes WHERE op = 'DELETE'
