from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, expr, lit

from rollbook.functions import clock, names
from rollbook.functions.grades import (
    CONVENTIONAL_BANDS,
    create_letter_grade_function,
    letter_grade,
)
from rollbook.functions.labels import (
    any_of,
    explode_matching_labels,
    first_matching_label,
)
from rollbook.functions.text import (
    format_date,
    empty_as_null,
    render_template,
    parse_date,
    parse_whole_number,
)
from tests.support import create_dataframe, collect_sorted_rows, settings

RECORD_GRADES_BY_SCORE = {
    **{-1: "F", 49: "F", 50: "C", 59: "C", 60: "D", 69: "D", 70: "B", 79: "B"},
    **{80: "B+", 89: "B+", 90: "A+", 100: "A+", 101: "A+", None: "A+"},
}


def evaluate_column_function(spark, column_fn, values, data_type="string") -> dict:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        collect_sorted_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_letter_grade_with_default_bands(spark):
    assert (
        evaluate_column_function(spark, letter_grade, RECORD_GRADES_BY_SCORE, "int")
        == RECORD_GRADES_BY_SCORE
    )


def test_sql_letter_grade_matches_default_bands(spark):
    create_letter_grade_function(spark)
    assert (
        evaluate_column_function(
            spark, lambda _: expr("letter_grade(value)"), RECORD_GRADES_BY_SCORE, "int"
        )
        == RECORD_GRADES_BY_SCORE
    )


def test_letter_grade_with_custom_bands(spark):
    expected = {55: "D", 65: "C", 94: "A", 95: "A+", None: "I"}
    assert (
        evaluate_column_function(
            spark,
            lambda score: letter_grade(score, CONVENTIONAL_BANDS, "I"),
            expected,
            "int",
        )
        == expected
    )


@pytest.mark.parametrize(
    "bands",
    [
        [],
        [(50, "F")],
        [(60, "D"), (50, "F"), (None, "A")],
        [(None, "F"), (50, "D"), (None, "A")],
    ],
)
def test_bands_must_be_ascending_with_unbounded_top_band(spark, bands):
    with pytest.raises(ValueError, match="rising limits"):
        letter_grade(lit(1), bands)


def test_parse_whole_number_rounds_half_away_from_zero(spark):
    expected = {
        "100": 100,
        "79.5": 80,
        "49.4": 49,
        "49.49": 49,
        " +7 ": 7,
        "-0.5": -1,
        "999999999.5": 10**9,
    }
    expected |= dict.fromkeys(
        ["x", "", " ", "1e2", ".5", "5.", "1234567890", "79\n", "٧٩", None]
    )
    assert evaluate_column_function(spark, parse_whole_number, expected) == expected


def test_parse_date_requires_valid_date_in_strict_iso_format(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime.min,
        "1582-10-10": datetime(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-1-5",
            "2024-12-15 ",
            "2024-12-15T09",
            "",
            None,
        ]
    )
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_template_renders_null_as_empty_string(spark):
    assert evaluate_column_function(
        spark, lambda _: render_template("<{value}>"), [4, None], "int"
    ) == {4: "<4>", None: "<>"}


def test_empty_as_null_converts_only_empty_strings(spark):
    assert evaluate_column_function(spark, empty_as_null, ["", " ", None]) == {
        "": None,
        " ": " ",
        None: None,
    }


def test_null_condition_is_treated_as_false(spark):
    value = col("value")
    conditions = {"big": value > 10, "positive": value > 0}
    df = create_dataframe(spark, [(20,), (5,), (None,)], "value int")
    assert collect_sorted_rows(
        df.select(
            value,
            first_matching_label(conditions, "other"),
            any_of(conditions.values()),
        )
    ) == [
        (None, "other", False),
        (5, "positive", True),
        (20, "big", True),
    ]
    assert collect_sorted_rows(
        df.select(value, explode_matching_labels(conditions))
    ) == [(5, "positive"), (20, "big"), (20, "positive")]


def test_timestamp_functions_ignore_session_time_zone(spark):
    berlin_dst_gap_time = datetime(2024, 3, 31, 2, 30, 15, 250)
    timestamp_col = clock.timestamp_literal(berlin_dst_gap_time)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        result_df = spark.range(1).select(
            timestamp_col,
            clock.timestamp_literal_seconds(berlin_dst_gap_time),
            clock.truncate_to_hour(timestamp_col),
            format_date(timestamp_col),
            clock.seconds_between(
                clock.timestamp_literal(datetime(2024, 3, 31)),
                clock.timestamp_literal(datetime(2024, 4, 1)),
            ),
        )
        assert collect_sorted_rows(result_df) == [
            (
                berlin_dst_gap_time,
                datetime(2024, 3, 31, 2, 30, 15),
                datetime(2024, 3, 31, 2),
                "2024-03-31",
                86400,
            )
        ]


def test_timezone_aware_run_time_is_formatted_as_utc():
    run_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert clock.format_timestamp(run_time) == "2025-01-01 00:00:00.000000"


def test_name_words_normalizes_case_whitespace_accents_and_punctuation(spark):
    # All names are synthetic test data.
    expected = {
        " ÉVA  d'Örn-Lund, ": "eva dorn lund",
        "Éva Lund": "eva lund",
        "ЙОЛА Ёж": "иола еж",
        "ガチ\u3000カ\u3099チ": "カチ カチ",
        "...": "",
        None: None,
    }
    assert evaluate_column_function(spark, names.name_words, expected) == expected
