-- The texts of each uploaded line that would not fit their columns.
WITH texts AS (
    SELECT line_id, 'name' AS column_name, name AS text, 255 AS byte_limit FROM intake_rows
    UNION ALL SELECT line_id, 'warning_reason', warning_reason, 255 FROM intake_rows
    UNION ALL SELECT line_id, 'academic_status', academic_status, 50 FROM intake_rows
    UNION ALL SELECT line_id, 'exam_type', exam_type, 50 FROM intake_rows
    UNION ALL SELECT line_id, 'statuses', unnest(statuses), 50 FROM intake_rows
)
SELECT line_id, column_name, max(strlen(text))::INT AS byte_length, byte_limit
FROM texts
WHERE strlen(text) > byte_limit
GROUP BY line_id, column_name, byte_limit
