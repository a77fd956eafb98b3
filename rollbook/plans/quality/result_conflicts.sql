-- Each way in which a result's score, grade and status disagree.
SELECT id AS result_id, 'NO_SCORE' AS finding FROM exam_results WHERE score IS NULL
UNION ALL
SELECT id, 'STALE_GRADE' FROM exam_results
WHERE score IS NOT NULL AND grade <> '' AND grade <>
    CASE WHEN score < 50 THEN 'F' WHEN score < 60 THEN 'C' WHEN score < 70 THEN 'D'
         WHEN score < 80 THEN 'B' WHEN score < 90 THEN 'B+' ELSE 'A+' END
UNION ALL
SELECT id, 'LOW_PASS' FROM exam_results WHERE status = 'PASS' AND score < 50
UNION ALL
SELECT id, 'HIGH_FAIL' FROM exam_results WHERE status = 'FAIL' AND score >= 50
UNION ALL
SELECT id, 'OTHER_STATUS' FROM exam_results WHERE status IS NULL OR status NOT IN ('PASS', 'FAIL')
