-- The students whose status and warnings disagree about whether they are suspended.
SELECT student.id AS student_id, academic_status, count(student_warning.id) AS warning_count,
    CASE
        WHEN academic_status = 'Suspended' THEN CASE WHEN warning_count < 3 THEN 'TOO_FEW_WARNINGS' END
        WHEN lower(trim(academic_status, ' ')) = 'suspended' THEN 'MISSPELLED_STATUS'
        WHEN warning_count >= 3 THEN 'NOT_YET_SUSPENDED'
    END AS finding
FROM student LEFT JOIN student_warning ON student_warning.student_id = student.id
GROUP BY student.id, academic_status
HAVING finding IS NOT NULL
