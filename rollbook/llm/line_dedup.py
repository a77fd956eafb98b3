"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

This is an exact set-similarity join based on PPJoin (Xiao et al., 2008). Each line is treated as a set of words ordered
by ascending frequency. Similar lines must share a prefix word, have similar lengths, and have enough words remaining
from that position. Candidate pairs that pass these filters are verified against the actual words. Frequencies are
estimated with a fixed number of counters; any ordering that is consistent across tasks gives the same result.

One earlier match is enough to remove a line, so the pairs in a cluster of similar lines are never enumerated: identical
sets are deduplicated first, each line is then compared with its best candidates, and only unmatched lines are compared
with all of them. The cost is therefore quadratic only in lines that have many candidates but match few of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
)

from rollbook.llm.columns import text_hash, let, flatten_row_result
from rollbook.llm.line_postings import COPY, CROWDED, RARE, build_filtered_postings
from rollbook.llm.line_search import LINE_KEY, LineSearch
from rollbook.llm.prefilter import prefiltered_semi_join
from rollbook.llm.shingles import JaccardThreshold
from rollbook.llm.tasks import SMALL_BATCH_CONF, compact_for_write, repartition_if_small
from rollbook.operators.joins import lookup_join
from rollbook.session import temporary_defaults
from rollbook.sources.scratch import materialize, release

# Maximum number of lines per word to compare in one task. More frequent words go through a join that Spark can split.
HOT_WORD_THRESHOLD = 10_000


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, crowded_above: int = HOT_WORD_THRESHOLD
) -> DataFrame:
    """Remove each line of ``text`` whose word-level Jaccard similarity to an earlier line is at least ``similarity``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. An earlier line counts even
    if it is itself removed. Lines without words are always kept, and a null text stays null. Null IDs sort last,
    different texts with the same ID are ordered by hash, and rows with the same ID and text get the same result.

    Returns all rows and columns, plus ``n_lines`` (before removal) and ``removed_lines`` (zero-based line numbers).
    """
    limit = JaccardThreshold(similarity)
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    rows = docs.select(sort_id.alias("doc_id"), text_hash(), struct("*").alias("row"))
    lines = split("row.text", "\n")
    texts = repartition_if_small(
        rows.select("doc_id", _line_id(lit(0)).alias("first_line"), "row.text")
    )
    with temporary_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        postings = _compact_and_materialize(
            build_filtered_postings(texts, limit, crowded_above)
        )
    duplicates = postings.filter(col("kind") == COPY).select(LINE_KEY)
    # Rare-word postings are already deduplicated, because a single shard sees all postings for the word.
    hot_postings = _compact_and_materialize(
        postings.filter(col("kind") == CROWDED).join(duplicates, LINE_KEY, "left_anti")
    )
    deduped_postings = postings.filter(col("kind") == RARE).unionByName(hot_postings)
    line_texts = _compact_and_materialize(
        _get_line_texts(rows, lines, deduped_postings)
    )
    search = LineSearch(line_texts, limit)
    removed = _compact_and_materialize(
        _line_numbers_by_document(
            duplicates.union(search.matched_lines(deduped_postings))
        )
    )
    search.release()
    release(postings, hot_postings, line_texts)

    def drop_duplicate_lines(all_lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), array_size(all_lines) - 1), col("numbers")
        )
        return struct(
            coalesce(
                array_join(transform(kept_indices, lambda i: all_lines[i]), "\n"),
                "row.text",
            ).alias("text"),
            coalesce(array_size(all_lines), lit(0)).alias("n_lines"),
            coalesce("numbers", array()).alias("removed_lines"),
        )

    joined = lookup_join(rows, removed, ["doc_id", "edition"])
    # Wrap the result in a generator expression so it is evaluated once, even if a downstream filter references it.
    return flatten_row_result(
        joined.select(
            "row", explode(array(let(lines, drop_duplicate_lines))).alias("result")
        )
    )


def _line_id(line_number: Column) -> Column:
    return (shiftleft(col("edition").cast("bigint"), 32) + line_number).alias("line")


def _line_numbers_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "doc_id", shiftright("line", 32).cast("int").alias("edition")
    ).agg(
        sort_array(collect_set(pmod("line", lit(1 << 32)).cast("int"))).alias("numbers")
    )


def _get_line_texts(rows: DataFrame, lines: Column, wanted: DataFrame) -> DataFrame:
    exploded = rows.select(
        "doc_id", "edition", posexplode(lines).alias("number", "text")
    )
    texts = exploded.select("doc_id", _line_id(col("number")), "text")
    return prefiltered_semi_join(texts, wanted.select(LINE_KEY)).distinct()


def _compact_and_materialize(rows: DataFrame) -> DataFrame:
    return materialize(compact_for_write(rows))
