import pytest

from rollbook import open_tables
from rollbook.operators.constraints import ConstraintViolation
from rollbook.plans.grading import jobs
from tests.odd_records import NEW_YEAR
from tests.support import collect_sorted_rows

EXAM_RESULTS = [(1, 1, 100, None, "PASS"), (2, 2, 79, "W", "PASS")]


def test_apply_grades_is_idempotent(spark, exports, out):
    expected = [(1, 1, 100, "A+", "PASS"), (2, 2, 79, "B", "PASS")]
    assert (
        collect_sorted_rows(
            jobs.apply_grades(spark, exports(exam_results=EXAM_RESULTS), out, NEW_YEAR)
        )
        == expected
    )
    assert collect_sorted_rows(jobs.apply_grades(spark, out, out, NEW_YEAR)) == expected


def test_grades_only_selected_results_and_reports_unknown_ids(spark, exports, out):
    input_dir = exports(
        exam_results=EXAM_RESULTS,
        score_updates=[(1, 1, 2, 0), (2, 1, 2, 0), (3, 1, 7, 0), (4, 1, None, 0)],
    )
    with pytest.raises(ConstraintViolation, match="No exam result"):
        jobs.grade_selected_results(spark, input_dir, out, NEW_YEAR, strict=True)
    jobs.grade_selected_results(spark, input_dir, out, NEW_YEAR)
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam_results"]) == [
        (1, 1, 100, None, "PASS"),
        (2, 2, 79, "B", "PASS"),
    ]
    assert collect_sorted_rows(tables["grading_errors"], "result_id") == [(7,)]


def test_batch_with_unknown_result_id_is_rolled_back(spark, exports, out):
    batch = [
        (seq, 1, result_id, score)
        for seq, (result_id, score) in enumerate(zip([1, 2, 3], [99, 98, 80]))
    ]
    jobs.batch_update_scores(
        spark, exports(exam_results=EXAM_RESULTS, score_updates=batch), out, NEW_YEAR
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam_results"]) == EXAM_RESULTS
    assert collect_sorted_rows(tables["batch_outcomes"]) == [
        (1, 3, 1, 2, False, "We are rolling back")
    ]
    assert collect_sorted_rows(
        tables["rolled_back_updates"], "result_id", "error_code", "error_message"
    ) == [
        (1, None, None),
        (2, None, None),
        (3, -20001, "error in update"),
    ]


def test_batch_update_keeps_latest_committed_score_and_is_idempotent(
    spark, exports, out
):
    updates = [
        (5, 1, 1, None),
        (1, 1, 1, 99),
        (2, 2, 2, 98),
        (8, 3, 2, 0),
        (9, 3, None, 0),
    ]
    expected = [(1, 1, None, None, "PASS", 5), (2, 2, 98, "W", "PASS", 2)]
    input_dir = exports(exam_results=EXAM_RESULTS, score_updates=updates)
    assert (
        collect_sorted_rows(jobs.batch_update_scores(spark, input_dir, out, NEW_YEAR))
        == expected
    )
    assert (
        collect_sorted_rows(jobs.batch_update_scores(spark, out, out, NEW_YEAR))
        == expected
    )
    assert collect_sorted_rows(
        open_tables(spark, out)["batch_outcomes"], "batch_id", "message"
    ) == [
        (1, "committed successfully"),
        (2, "committed successfully"),
        (3, "We are rolling back"),
    ]


def test_grade_selected_results_accepts_explicit_ids(spark, exports, out):
    input_dir = exports(
        exam_results=[
            (1, 1, 100, None, "PASS"),
            (2, 1, 79, None, "PASS"),
            (3, 1, 10, None, "FAIL"),
        ]
    )
    jobs.grade_selected_results(spark, input_dir, out, NEW_YEAR, result_ids=[1, 2, 404])
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam_results"], "id", "grade") == [
        (1, "A+"),
        (2, "B"),
        (3, None),
    ]
    assert collect_sorted_rows(tables["grading_errors"], "result_id") == [(404,)]


def test_post_and_grade_deduplicates_input_and_grades_only_new_results(
    spark, exports, out
):
    mark_sheet = {
        "line_id": 1,
        "target_table": "exam_results",
        "op": "INSERT",
        "scores": ["100", "absent", "79.4"],
    }
    input_dir = exports(
        exam_results=[(7, None, 10, None, "FAIL")], intake_rows=[mark_sheet, mark_sheet]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.post_and_grade_results(spark, input_dir, out, NEW_YEAR),
            "id",
            "score",
            "grade",
            "is_new",
        ) == [
            (7, 10, None, False),
            (8, 100, "A+", True),
            (9, 79, "B", True),
        ]
    assert collect_sorted_rows(
        open_tables(spark, out)["refused_marks"], "score_text", "outcome"
    ) == [("absent", "BAD_NUMBER")]
