"""Letter grades and result statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, when

# Each band is (exclusive upper bound, letter grade). The last band is unbounded.
Bands = Sequence[tuple[int | None, str]]

# Grading scale used by the stored records. C really does rank below D, no score maps to a plain A,
# and a null score falls through to the last band.
RECORD_BANDS: Bands = (
    (50, "F"),
    (60, "C"),
    (70, "D"),
    (80, "B"),
    (90, "B+"),
    (None, "A+"),
)
RECORD_NULL_GRADE = "A+"

# Grading scale with the letters in conventional order.
CONVENTIONAL_BANDS: Bands = (
    (50, "F"),
    (60, "D"),
    (70, "C"),
    (80, "B"),
    (90, "B+"),
    (95, "A"),
    (None, "A+"),
)

PASS_MARK = 50
FAILING_LETTER = "F"

# Examiners enter the status manually. Only exact matches count, regardless of the score.
PASS, FAIL = "PASS", "FAIL"


def letter_grade(
    score: Column,
    bands: Bands = RECORD_BANDS,
    null_grade: str | None = RECORD_NULL_GRADE,
) -> Column:
    """Return the grade of the first band whose upper bound exceeds ``score``, or ``null_grade`` for a null score."""
    bounds = [upper_bound for upper_bound, _ in bands]
    if (
        bounds[-1:] != [None]
        or None in bounds[:-1]
        or bounds[:-1] != sorted(set(bounds[:-1]))
    ):
        raise ValueError(
            f"Bands need rising limits, and none on the last band: {bands!r}"
        )
    grade_expr = when(score.isNull(), lit(null_grade).cast("string"))
    for upper_bound, grade in bands[:-1]:
        grade_expr = grade_expr.when(score < upper_bound, grade)
    return grade_expr.otherwise(bands[-1][1])


def is_pass() -> Column:
    """Return whether ``status`` equals ``PASS``; never null."""
    return col("status").eqNullSafe(PASS)


def is_fail() -> Column:
    """Return whether ``status`` equals ``FAIL``; never null."""
    return col("status").eqNullSafe(FAIL)


def create_letter_grade_function(spark: SparkSession) -> None:
    """Register ``RECORD_BANDS`` as the temporary SQL function ``letter_grade(score)``, which Spark inlines."""
    branches = " ".join(
        f"WHEN p_score < {upper_bound} THEN '{grade}'"
        for upper_bound, grade in RECORD_BANDS[:-1]
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION letter_grade(p_score INT) RETURNS STRING
        RETURN CASE WHEN p_score IS NULL THEN '{RECORD_NULL_GRADE}' {branches} ELSE '{RECORD_BANDS[-1][1]}' END
        """)
