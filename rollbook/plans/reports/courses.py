"""Course performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rollbook.functions.grades import is_pass
from rollbook.functions.text import empty_as_null
from rollbook.operators.joins import (
    fits_broadcast,
    select_with_key,
    lookup_join,
    materialize_for_join,
)
from rollbook.operators.sizing import with_shuffle_hash_hint, estimate_partition_count
from rollbook.plans.reports import layout
from rollbook.plans.results import (
    filter_complete_registrations,
    join_results_to_registrations,
)
from rollbook.sources.publishing import Report


def course_report(
    exam_results: DataFrame, registration: DataFrame, course_id: int | None = None
) -> DataFrame:
    """Return exam results with their student and course IDs, optionally filtered to one course."""
    if course_id is None:
        registration = registration.filter("course_id IS NOT NULL")
    else:
        registration = materialize_for_join(
            registration.filter(col("course_id") == course_id), exam_results
        )
    return join_results_to_registrations(exam_results, registration).select(
        "course_id",
        col("id").alias("result_id"),
        "student_id",
        "score",
        "grade",
        "status",
    )


def create_course_report_function(spark: SparkSession) -> None:
    """Register the SQL table function ``course_report`` over the ``registration`` and ``exam_results`` views."""
    # A parameter named course_id would be shadowed by the column, making the filter always true.
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION course_report(p_course_id BIGINT)
        RETURNS TABLE (student_id BIGINT, score INT, grade STRING, status STRING)
        RETURN SELECT enrolled.student_id, result.score, result.grade, result.status
               FROM exam_results AS result
               JOIN (SELECT * FROM registration WHERE course_id = p_course_id) AS enrolled
                 ON result.registration_id = enrolled.id
        """)


def count_passes_and_fails(course_ids: DataFrame, report: DataFrame) -> DataFrame:
    """Count passes and fails per course. Any non-passing status, including null, counts as a fail here."""
    counts = report.groupBy("course_id").agg(
        count_if(is_pass()).alias("pass_n"), count_if(~is_pass()).alias("fail_n")
    )
    return course_ids.join(counts, "course_id", "left").fillna(0, ["pass_n", "fail_n"])


def format_course_report(course_ids: DataFrame, report: DataFrame) -> Report:
    """Format each course's report as text. Detail lines retain ``result_id`` as a sort key.

    Totals are computed from the written detail lines, so ``report`` is scanned only once.
    """
    grade_or_score = coalesce(empty_as_null(col("grade")), col("score").cast("string"))
    detail_columns = layout.format_report_line(
        layout.DETAILS, layout.RESULT_LINE, mark=grade_or_score
    )
    summary_lines = array(
        struct(*layout.format_report_line(layout.HEADER, layout.COURSE_HEADING)),
        struct(*layout.format_report_line(layout.PASS_TOTAL, layout.PASS_LINE)),
        struct(*layout.format_report_line(layout.FAIL_TOTAL, layout.FAIL_LINE)),
    )
    if fits_broadcast(course_ids):
        filtered_report = report.join(course_ids, "course_id", "left_semi")
    else:
        # An inner join stays last in the plan, and output partitioned by course is cheaper to count and sort.
        filtered_report = lookup_join(
            report, course_ids.distinct(), "course_id", "inner"
        )
    return Report(
        filtered_report.select("course_id", *detail_columns, "result_id", "status"),
        order_by=["course_id", "section", "result_id"],
        summary=lambda details: count_passes_and_fails(course_ids, details).select(
            "course_id", inline(summary_lines)
        ),
        hidden=["status"],
    )


def rank_students_by_course(
    exam_results: DataFrame, registration: DataFrame
) -> DataFrame:
    """Rank students within each course by best score; ties share a rank.

    Ranks are derived from a per-course score histogram to avoid sorting an entire course in one task.
    """
    best_scores = (
        join_results_to_registrations(
            exam_results.filter("score IS NOT NULL"),
            filter_complete_registrations(registration),
        )
        .groupBy("course_id", "student_id")
        .agg(F.max("score").alias("best_score"))
    )
    course_window = Window.partitionBy("course_id")
    cumulative_count = F.sum("count").over(course_window.orderBy(desc("best_score")))
    ranks = (
        best_scores.groupBy("course_id", "best_score")
        .count()
        .select(
            "course_id",
            "best_score",
            (cumulative_count - col("count") + 1).alias("class_rank"),
            F.sum("count").over(course_window).alias("class_size"),
        )
    )
    return lookup_join(best_scores, ranks, ["course_id", "best_score"], "inner").select(
        *best_scores.columns, "class_rank", "class_size"
    )


def build_department_rollup(
    exam_results: DataFrame,
    registration: DataFrame,
    course: DataFrame,
    professor: DataFrame,
) -> DataFrame:
    """Aggregate exam results by professor, by department and overall.

    Student counts are distinct at each grain. Flagging each student's first result per professor, per department and
    overall makes those counts additive, like the other measures.
    """
    course_professors = select_with_key(course, "course_id", "professor_id").join(
        select_with_key(professor, "professor_id", "department"), "professor_id"
    )
    num_partitions = estimate_partition_count(exam_results, registration)
    # Results with a null student_id need not be co-located, so salt them by registration to avoid skew.
    partition_keys = ["student_id", "unowned"]
    student_window = Window.partitionBy(partition_keys).orderBy(
        "department", "professor_id"
    )
    is_first_overall = lag("professor_id").over(student_window).isNull()
    is_first_in_department = is_first_overall | ~lag("department").over(
        student_window
    ).eqNullSafe(col("department"))
    is_first_with_professor = is_first_in_department | (
        lag("professor_id").over(student_window) != col("professor_id")
    )
    first_result_flags = {
        "of_professor": is_first_with_professor,
        "of_department": is_first_in_department,
        "of_all": is_first_overall,
    }
    professor_totals = (
        join_results_to_registrations(exam_results, registration, num_partitions)
        .join(
            with_shuffle_hash_hint(
                materialize_for_join(course_professors, registration)
            ),
            "course_id",
        )
        .withColumns(
            {
                "passed": is_pass(),
                "unowned": when(isnull("student_id"), col("registration_id")),
            }
        )
        .repartition(num_partitions, *partition_keys)
        .withColumns(
            {
                name: isnotnull("student_id") & flag
                for name, flag in first_result_flags.items()
            }
        )
        .groupBy("department", "professor_id")
        .agg(
            count("*").alias("results"),
            count_if("passed").alias("passes"),
            count("score").alias("scores"),
            F.sum("score").alias("points"),
            *(count_if(name).alias(name) for name in first_result_flags),
        )
    )
    grain_rows = professor_totals.selectExpr(
        """
        stack(3, 'PROFESSOR', department, professor_id, of_professor,
                 'DEPARTMENT', department, NULL, of_department,
                 'TOTAL', NULL, NULL, of_all) AS (grain, department, professor_id, students)
        """,
        "results",
        "passes",
        "scores",
        "points",
    )
    empty_total = exam_results.sparkSession.range(1).select(lit("TOTAL").alias("grain"))
    return (
        grain_rows.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "department", "professor_id")
        .agg(
            zeroifnull(F.sum("results")).alias("result_count"),
            zeroifnull(F.sum("passes")).alias("pass_count"),
            zeroifnull(F.sum("students")).alias("student_count"),
            try_divide(F.sum("points"), F.sum("scores")).alias("mean_score"),
        )
    )
