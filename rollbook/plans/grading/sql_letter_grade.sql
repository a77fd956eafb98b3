-- Each course's results by the letter of their score.
SELECT course_id,
    CASE WHEN score < 50 THEN 'F' WHEN score < 60 THEN 'C' WHEN score < 70 THEN 'D'
         WHEN score < 80 THEN 'B' WHEN score < 90 THEN 'B+' ELSE 'A+' END AS grade,
    count(*) AS result_count
FROM exam_results JOIN registration ON registration.id = registration_id
GROUP BY 1, 2
