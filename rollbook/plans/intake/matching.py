"""Exact and fuzzy name matching against existing students."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.names import is_one_typo, name_words, sort_words, typo_key
from rollbook.operators.joins import select_with_key, lookup_join
from rollbook.operators.sizing import estimate_partition_count
from rollbook.plans.intake.lines import matches_target, get_uploaded_lines
from rollbook.sources.schemas import STUDENT
from rollbook.sources.scratch import materialize, materialize_with_metrics

# Ways two spellings of a name can differ, ordered from highest to lowest match confidence.
MATCH_TYPES = ("FORMATTING", "WORD_ORDER", "TYPO")

# Approximate size of a name's typo keys relative to the name itself.
_KEY_EXPANSION_FACTOR = 8


def find_exact_matches(intake_rows: DataFrame, student: DataFrame) -> DataFrame:
    """Return the number of exact name matches for each uploaded student, and the match with the lowest id."""
    students_by_name = (
        student.filter("name <> ''")
        .groupBy("name")
        .agg(
            count("*").alias("match_count"),
            F.min("id").alias("first_student_id"),
            min_by("academic_status", "id").alias("academic_status"),
        )
    )
    return (
        lookup_join(_get_uploaded_names(intake_rows), students_by_name, "name")
        .select("line_id", "match_count", "first_student_id", "academic_status")
        .fillna({"match_count": 0})
    )


def get_most_common_name(student: DataFrame) -> str | None:
    """Return the most common student name, breaking ties by lowest student id."""
    name_counts = (
        student.filter("name <> ''")
        .groupBy("name")
        .agg(count("*").alias("students"), F.min("id").alias("id"))
    )
    most_common = name_counts.orderBy(desc("students"), "id").first()
    return most_common["name"] if most_common else None


def match_applicants_to_students(
    applications: DataFrame, student: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Deduplicate applications and attach the student with the best exact or fuzzy name match, if any.

    Candidates are ranked by match type, then primary name before alias, then lowest student id.
    """
    applicants = _with_name_words(applications.dropDuplicates(["line_id"]))
    valid_aliases = lookup_join(
        aliases, select_with_key(student, "student_id"), "student_id", "left_semi"
    )
    names = student.selectExpr(
        "false AS is_alias", "id AS student_id", "name AS stored_name"
    ).union(valid_aliases.selectExpr("true", "student_id", "name"))
    name_groups = names.groupBy(
        name_words(col("stored_name")).alias("stored_words")
    ).agg(
        F.min(struct(*names.columns)).alias("first"),
        count_distinct("student_id").alias("namesake_count"),
    )
    stored_names, metrics = materialize_with_metrics(
        _with_name_number(name_groups),
        longest=zeroifnull(F.max(length("stored_words"))),
    )
    best_matches = (
        _fuzzy_match_names(
            applicants.filter("words <> ''").select("words").distinct(),
            stored_names,
            metrics["longest"],
            closest_only=True,
        )
        .groupBy("words")
        .agg(
            F.min(struct("rank", "first", "similarity", "namesake_count")).alias("best")
        )
    )
    return lookup_join(applicants, best_matches, "words").select(
        "line_id",
        "name",
        *(f"best.first.{name}" for name in ("student_id", "stored_name", "is_alias")),
        get(lit(list(MATCH_TYPES)), "best.rank").alias("difference"),
        "best.similarity",
        "best.namesake_count",
    )


def find_probable_duplicates(intake_rows: DataFrame, student: DataFrame) -> DataFrame:
    """Return the best match for each uploaded student whose name is already stored with a different spelling.

    Names are deduplicated before matching and joined back to the uploaded lines afterwards, which avoids
    quadratic work when many people share a name.
    """
    uploaded = _with_name_words(_get_uploaded_names(intake_rows)).filter("words <> ''")
    spellings, metrics = materialize_with_metrics(
        student.groupBy("name")
        .agg(count("*").alias("students"), F.min("id").alias("student_id"))
        .withColumn("words", name_words(col("name"))),
        longest=zeroifnull(F.max(length("words"))),
    )
    names = uploaded.select("name", "words").distinct()
    name_groups = spellings.groupBy(col("words").alias("stored_words")).agg(
        F.sum("students").alias("students")
    )
    candidates = _fuzzy_match_names(
        uploaded.select("words").distinct(),
        materialize(_with_name_number(name_groups)),
        metrics["longest"],
    )
    # Keep the top two spellings per group: if the first equals the uploaded name, the second is the best alternative.
    spelling_rank = row_number().over(Window.partitionBy("words").orderBy("student_id"))
    top_spellings = (
        spellings.withColumn("place", spelling_rank)
        .filter("place <= 2")
        .selectExpr(
            "words AS stored_words", "name AS stored_name", "student_id", "place"
        )
    )
    alternative_spelling = when(
        col("stored_name") != col("name"),
        struct("rank", "student_id", "stored_name", "similarity"),
    )
    matches = (
        lookup_join(
            names, candidates.join(top_spellings, "stored_words"), "words", "inner"
        )
        .groupBy("name")
        .agg(
            F.min(alternative_spelling).alias("best"),
            expr("sum(students) FILTER (WHERE place = 1) AS students"),
        )
        .filter("best IS NOT NULL")
        .join(
            spellings.selectExpr("name", "students AS same_spelling_count"),
            "name",
            "left",
        )
        .fillna({"same_spelling_count": 0})
    )
    return lookup_join(uploaded, matches, "name", "inner").select(
        "line_id",
        "name",
        "best.student_id",
        "best.stored_name",
        get(lit(list(MATCH_TYPES)), "best.rank").alias("difference"),
        (col("students") - col("same_spelling_count")).alias("candidate_count"),
        "same_spelling_count",
        "best.similarity",
    )


def _fuzzy_match_names(
    incoming: DataFrame,
    stored: DataFrame,
    max_stored_length: int,
    closest_only: bool = False,
) -> DataFrame:
    """Return matching pairs of ``words`` and ``stored_words``, with ``rank`` as an index into ``MATCH_TYPES``.

    ``similarity`` is the fraction of the longer name that needs no edit. A one-typo match is weaker evidence for a
    short name, so it scores lower, and pairs with zero similarity are dropped. ``stored`` must be materialized after
    ``_with_name_number``. With ``closest_only``, typo matching is skipped for names that match on the same words.
    """
    words = col("words")
    stored_words = col("stored_words")
    rank = when(words == stored_words, MATCH_TYPES.index("FORMATTING")).otherwise(
        MATCH_TYPES.index("WORD_ORDER")
    )
    word_matches = incoming.join(
        stored, sort_words(words) == sort_words(stored_words)
    ).withColumn("rank", rank)
    num_partitions = estimate_partition_count(
        incoming, stored, growth=_KEY_EXPANSION_FACTOR
    )
    if closest_only:
        word_matches = materialize(word_matches)
        incoming = incoming.join(word_matches, "words", "left_anti")
    # Each stored name has one key per character and few of them match, so shuffle only the key and name_number.
    stored_keys = (
        _with_typo_keys(stored, stored_words)
        .select("key", "name_number")
        .repartition(num_partitions, "key")
    )
    incoming_keys = _with_typo_keys(
        incoming.filter(length(words) <= max_stored_length + 1), words
    ).repartition(num_partitions, "key")
    # Join fan-out is bounded: a key maps to at most one name per letter of the alphabet and character position.
    typo_matches = (
        stored_keys.join(incoming_keys.hint("shuffle_hash"), "key")
        .join(stored, "name_number")
        .filter(
            is_one_typo(words, stored_words, col("place"))
            & (sort_words(words) != sort_words(stored_words))
        )
        .select(
            *incoming.columns,
            *stored.columns,
            lit(MATCH_TYPES.index("TYPO")).alias("rank"),
        )
        .distinct()
    )
    typo_matches = typo_matches.withColumn(
        "similarity", 1 - 1 / greatest(length(words), length(stored_words))
    )
    return word_matches.withColumn("similarity", lit(1.0)).unionByName(
        typo_matches.filter("similarity > 0")
    )


def _with_name_number(names: DataFrame) -> DataFrame:
    """Add a surrogate key, ``name_number``, which is stable only after the rows are materialized."""
    return names.withColumn("name_number", monotonically_increasing_id())


def _with_name_words(lines: DataFrame) -> DataFrame:
    return materialize(lines.withColumn("words", name_words(col("name"))))


def _with_typo_keys(names: DataFrame, words: Column) -> DataFrame:
    """Explode each name into one ``key`` per deleted character position (``place``), plus one for the full name."""
    positions = names.withColumn("place", explode(sequence(lit(0), length(words))))
    return positions.withColumn("key", typo_key(words, col("place")))


def _get_uploaded_names(intake_rows: DataFrame) -> DataFrame:
    return get_uploaded_lines(intake_rows, matches_target(STUDENT, "INSERT"), ["name"])
