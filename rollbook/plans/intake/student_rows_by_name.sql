-- The students who bear the commonest name.
SELECT id, name, academic_status, total_credits
FROM student
WHERE name = (SELECT name FROM student WHERE name <> '' GROUP BY name ORDER BY count(*) DESC, min(id) LIMIT 1)
