"""Exact set similarity join: find pairs of sets with a minimum number of shared members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from rollbook.operators.joins import count_by, lookup_join
from rollbook.operators.sizing import sized_shuffles, estimate_partition_count
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize, materialize_with_metrics


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    tile_size: int = 256,
    with_sizes: bool = False,
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with ``shared`` >= ``min_shared``, given distinct (``set``, ``member``) rows.

    ``with_sizes`` adds the size of each set as ``size_a`` and ``size_b``.

    The rows are shuffled once to build an inverted index from member to sets, so only sets sharing a member are paired.
    A member of more than ``tile_size`` sets is considered frequent: it generates too many pairs for a single task.
    """
    if min_shared < 1:
        raise ValueError("Sets must share at least one member.")
    frequency = col("width")
    is_frequent = frequency > tile_size
    inverted_index = (
        memberships.filter("member IS NOT NULL")
        .groupBy("member")
        .agg(sort_array(collect_set("set")).alias("sets"))
        .withColumn("width", size("sets").cast("bigint"))
    )
    with sized_shuffles(memberships):
        inverted_index, metrics = materialize_with_metrics(
            inverted_index,
            wide=count_if(is_frequent),
            pairs_per_row=try_divide(
                F.sum(when(~is_frequent, frequency * (frequency - 1) / 2)),
                F.sum(frequency),
            ),
        )
    postings = inverted_index.select("member", "width", explode("sets").alias("set"))

    infrequent_pairs = _pairs_from_lists(
        inverted_index.filter(~is_frequent),
        estimate_partition_count(inverted_index, growth=metrics["pairs_per_row"] or 0),
    )
    if metrics["wide"]:
        pairs = _count_with_frequent_members(
            infrequent_pairs,
            postings.filter(is_frequent),
            metrics["wide"],
            min_shared,
            tile_size,
        )
    else:
        pairs = _count_pairs(infrequent_pairs)
    pairs = pairs.filter(col("shared") >= min_shared)
    if not with_sizes:
        return pairs

    sizes = count_by(postings, "set", "size")
    pairs = lookup_join(pairs, sizes.toDF("set_a", "size_a"), "set_a", "inner")
    pairs = lookup_join(pairs, sizes.toDF("set_b", "size_b"), "set_b", "inner")
    return pairs.select("set_a", "set_b", "shared", "size_a", "size_b")


def _count_with_frequent_members(
    infrequent_pairs: DataFrame,
    frequent: DataFrame,
    num_frequent: int,
    min_shared: int,
    tile_size: int,
) -> DataFrame:
    """Count shared members, combining pairs from infrequent members with those from the ``frequent`` memberships.

    Two sets with ``min_shared`` common members must share one outside the ``min_shared - 1`` most frequent of
    either, so each set defers that many frequent members. Deferred members generate no candidate pairs and are
    looked up only for candidates that could still reach ``min_shared``. This is prefix filtering (Chaudhuri,
    Ganti and Kaushik, ICDE 2006).
    """
    rank = row_number().over(Window.partitionBy("set").orderBy(desc("width"), "member"))
    deferred = materialize(
        frequent.select("set", "member", rank.alias("place")).filter(
            col("place") < min_shared
        )
    )
    frequent_pairs = _tiled_pairs(
        frequent.join(deferred, ["set", "member"], "left_anti"), tile_size
    )
    candidates = materialize(
        _count_pairs(infrequent_pairs.unionByName(frequent_pairs)).filter(
            col("shared") + num_frequent >= min_shared
        )
    )
    return (
        candidates.unionByName(_count_deferred_members(candidates, deferred, frequent))
        .groupBy("set_a", "set_b")
        .agg(F.sum("shared").alias("shared"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("set_a", "set_b").agg(count("*").alias("shared"))


def _pairs_from_lists(inverted_index: DataFrame, num_partitions: int) -> DataFrame:
    """Pair each set in a member's sorted list with every set that follows it."""
    following_sets = F.slice("sets", col("place") + 2, size("sets"))
    # Pairing multiplies the row count, so repartition to keep the small input from being coalesced into few tasks.
    return (
        inverted_index.filter("width > 1")
        .repartition(num_partitions, "member")
        .select("sets", posexplode("sets").alias("place", "set_a"))
        .select("set_a", explode(following_sets).alias("set_b"))
    )


def _tiled_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Pair each member's sets with a tiled self-join. Sets are hashed into buckets, and each tile pairs two buckets."""
    num_buckets = ceil(col("width") / tile_size).cast("int")
    tiled = memberships.select(
        "member",
        "set",
        pmod(F.hash("set"), num_buckets).alias("own"),
        explode(sequence(lit(0), num_buckets - 1)).alias("other"),
    )
    left = tiled.toDF("member", "set_a", "strip_a", "strip_b")
    right = tiled.toDF("member", "set_b", "strip_b", "strip_a")
    # The join multiplies the row count, so repartition to keep the small input from being coalesced into few tasks.
    join_keys = ["member", "strip_a", "strip_b"]
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter("set_a < set_b")
        .select("set_a", "set_b")
    )


def _count_deferred_members(
    pairs: DataFrame, deferred: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Count the members deferred by one set of a pair that also belong to the other set."""

    def match_deferred(set_col: str, other_col: str) -> DataFrame:
        return (
            pairs.join(deferred.withColumnRenamed("set", set_col), set_col)
            .join(
                frequent.withColumnRenamed("set", other_col),
                [other_col, "member"],
                "left_semi",
            )
            .select("set_a", "set_b", "member")
        )

    matches = match_deferred("set_a", "set_b").unionByName(
        match_deferred("set_b", "set_a")
    )
    return matches.groupBy("set_a", "set_b").agg(
        count_distinct("member").alias("shared")
    )
