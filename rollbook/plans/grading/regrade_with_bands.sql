-- Each result's letter on the conventional scale.
SELECT id, score,
    CASE WHEN score >= 95 THEN 'A+' WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B+' WHEN score >= 70 THEN 'B'
         WHEN score >= 60 THEN 'C' WHEN score >= 50 THEN 'D' WHEN score < 50 THEN 'F' END AS grade
FROM exam_results
