-- The required columns that each uploaded row leaves empty.
WITH cells AS (
    SELECT line_id, target_table, unnest(CASE target_table
        WHEN 'student' THEN map_entries(
            MAP {'name': name, 'academic_status': academic_status, 'total_credits': total_credits::VARCHAR})
        WHEN 'course' THEN map_entries(MAP {'name': name, 'credit_hours': credit_hours::VARCHAR})
        WHEN 'exam' THEN map_entries(MAP {'exam_date': exam_date, 'exam_type': exam_type})
    END) AS cell
    FROM intake_rows WHERE op = 'INSERT'
)
SELECT DISTINCT line_id, target_table, cell.key AS column_name FROM cells WHERE coalesce(cell.value, '') = ''
