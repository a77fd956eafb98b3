-- The students after the uploaded lines, replayed one by one. A null state is an absent row.
WITH RECURSIVE lines AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY line_id) AS turn,
        EXISTS (SELECT 1 FROM registration WHERE student_id = line.student_id)
        OR EXISTS (SELECT 1 FROM student_warning WHERE student_id = line.student_id) AS in_use,
        op = 'INSERT' OR coalesce(list_contains(set_columns, 'name'), false) AS sets_name,
        op = 'INSERT' OR coalesce(list_contains(set_columns, 'academic_status'), false) AS sets_status,
        op = 'INSERT' OR coalesce(list_contains(set_columns, 'total_credits'), false) AS sets_credits
    FROM (SELECT DISTINCT * FROM intake_rows WHERE target_table = 'student' AND student_id IS NOT NULL) AS line
), replay AS (
    SELECT id, 0::BIGINT AS turn,
        CASE WHEN name IS NOT NULL THEN {'name': name, 'status': academic_status, 'credits': total_credits} END AS state
    FROM student FULL JOIN (SELECT DISTINCT student_id AS id FROM lines) USING (id)
    UNION ALL
    SELECT id, lines.turn,
        CASE
            WHEN op = 'DELETE' AND NOT in_use THEN NULL
            WHEN op = CASE WHEN state IS NULL THEN 'INSERT' ELSE 'UPDATE' END
                AND (NOT sets_name OR strlen(name) BETWEEN 1 AND 255)
                AND (NOT sets_status OR strlen(academic_status) BETWEEN 1 AND 50)
                AND (NOT sets_credits OR total_credits IS NOT NULL)
            THEN {
                'name': if(sets_name, name, state.name),
                'status': if(sets_status, academic_status, state.status),
                'credits': if(sets_credits, total_credits, state.credits)
            }
            ELSE state
        END
    FROM replay JOIN lines ON student_id = id AND lines.turn = replay.turn + 1
)
SELECT id, state.name AS name, state.status AS academic_status, state.credits AS total_credits
FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY id) AND state IS NOT NULL
