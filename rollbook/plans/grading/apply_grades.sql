-- The exam results with the letter of each score.
SELECT id, registration_id, score,
    CASE WHEN score < 50 THEN 'F' WHEN score < 60 THEN 'C' WHEN score < 70 THEN 'D'
         WHEN score < 80 THEN 'B' WHEN score < 90 THEN 'B+' ELSE 'A+' END AS grade,
    status
FROM exam_results
