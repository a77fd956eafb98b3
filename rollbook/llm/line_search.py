"""Search stage of the line similarity join: find lines with an earlier match, given their postings and text.

One match is enough, so each line probes the posting lists of its prefix words in rounds of increasing size and stops at
the first round with a match. Each round verifies the closest candidate first, and the others only if that one fails.

For two similar lines, the first common word falls in the smaller line's short prefix: the prefix needed to match a line
of the same size. Postings outside the short prefix are therefore never joined to each other, which avoids comparing
templated lines that differ only in their rare words, however many there are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.line_postings import CROWDED
from rollbook.llm.shingles import JaccardThreshold
from rollbook.llm.tasks import compact_for_write, make_text_udf
from rollbook.operators.changes import union_all
from rollbook.operators.joins import lookup_join, filter_by_keys
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

# Identifies a line in the corpus. ``line`` packs the text hash (high 32 bits) and the line number (low 32 bits).
LINE_KEY = ["doc_id", "line"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line"]
_EARLIER_LINE_CONDITION = (
    "earlier_doc_id < doc_id OR (earlier_doc_id = doc_id AND earlier_line < line)"
)
_FILTER_COLUMNS = [*LINE_KEY, "size", "rest", "low_bits", "high_bits"]

# Each word has two posting lists: one for lines that have it in their short prefix, and one for the rest.
_POSTING_LIST_KEY = ["word", "in_short_prefix"]

# Postings probed per list in the first round, the growth factor between rounds, and postings per join key.
_INITIAL_PROBES = 16
_PROBE_GROWTH_FACTOR = 32
_TILE_SIZE = 1024


class LineSearch:
    """Verifies candidate pairs against each line's ``text`` in ``line_texts`` and materializes the results."""

    def __init__(self, line_texts: DataFrame, limit: JaccardThreshold):
        self._wording, self._limit = line_texts, limit
        self._outcomes: list[DataFrame] = []
        self.n_verified = 0

    def matched_lines(self, postings: DataFrame) -> DataFrame:
        """Return the lines in the filtered ``postings`` that match an earlier line, possibly with duplicates."""
        self._verify_all(postings.filter(_EARLIER_LINE_CONDITION))
        probe_postings = postings.filter(
            col("earlier_line").isNotNull() | (col("kind") == CROWDED)
        )
        unmatched = materialize(
            compact_for_write(
                self._unmatched(probe_postings.select("word", *_FILTER_COLUMNS))
            )
        )
        index = filter_by_keys(postings, unmatched.select("word")).withColumn(
            "in_short_prefix", self._in_short_prefix()
        )
        list_sizes = materialize(
            compact_for_write(
                index.groupBy(_POSTING_LIST_KEY).agg(count("*").alias("holders"))
            )
        )
        index = materialize(
            compact_for_write(
                _with_probe_order(lookup_join(index, list_sizes, _POSTING_LIST_KEY))
            )
        )

        lists_to_probe = when(self._in_short_prefix(), lit([True, False])).otherwise(
            lit([True])
        )
        probes = lookup_join(
            unmatched.withColumn("in_short_prefix", explode(lists_to_probe)),
            list_sizes,
            _POSTING_LIST_KEY,
            "inner",
        )
        probes, max_list_size = _materialize_with_max_list_size(probes)
        release(unmatched, list_sizes)
        probe_range = range(_INITIAL_PROBES)
        while probe_range.start < max_list_size:
            self._try_turns(probes, index, probe_range)
            probe_range = range(
                probe_range.stop, probe_range.stop * _PROBE_GROWTH_FACTOR
            )
            if probe_range.start < max_list_size:
                previous_probes = probes
                pending_probes = probes.filter(col("holders") > probe_range.start)
                probes, max_list_size = _materialize_with_max_list_size(
                    self._unmatched(pending_probes)
                )
                release(previous_probes)
        release(probes, index)
        return self._matched()

    def release(self) -> None:
        """Drop the materialized tables backing the result of ``matched_lines``."""
        release(*self._outcomes)

    def _matched(self) -> DataFrame:
        return union_all(self._outcomes).filter("similar").select(LINE_KEY)

    def _unmatched(self, postings: DataFrame) -> DataFrame:
        return postings.join(self._matched(), LINE_KEY, "left_anti")

    def _in_short_prefix(self) -> Column:
        size = col("size").cast("bigint")
        return self._limit.reached(col("rest").cast("bigint"), size, size)

    def _try_turns(
        self, probes: DataFrame, index: DataFrame, probe_range: range
    ) -> None:
        if self._verify(
            _closest_candidates(self._candidates(probes, index, probe_range))
        ):
            unresolved = probes.join(
                self._outcomes[-1].filter("NOT similar"), LINE_KEY, "left_semi"
            )
            self._verify_all(self._candidates(unresolved, index, probe_range))

    def _candidates(
        self, probes: DataFrame, index: DataFrame, probe_range: range
    ) -> DataFrame:
        """Join probes to the postings in ``probe_range`` and apply the length, positional and parity filters."""
        last_position = least("holders", lit(probe_range.stop)) - 1
        tiles = sequence(
            lit(probe_range.start // _TILE_SIZE).cast("bigint"),
            floor(last_position / _TILE_SIZE),
        )
        index = index.filter(
            col("turn").between(probe_range.start, probe_range.stop - 1)
        )
        size = col("size").cast("bigint")
        earlier_size = col("earlier_size")
        hamming_distance = sum(
            bit_count(expr(f"{bits} ^ earlier_{bits}"))
            for bits in ("low_bits", "high_bits")
        )
        max_overlap = least(
            "rest",
            "earlier_rest",
            shiftright(size + earlier_size - hamming_distance, 1),
        )
        return (
            probes.withColumn("tile", explode(tiles))
            .join(
                index.withColumn("tile", floor(col("turn") / _TILE_SIZE)),
                [*_POSTING_LIST_KEY, "tile"],
            )
            .filter(
                expr(_EARLIER_LINE_CONDITION)
                & self._limit.reached(max_overlap, size, earlier_size)
            )
            .select(*LINE_KEY, *_EARLIER_LINE_KEY, hamming_distance.alias("differing"))
        )

    def _verify_all(self, pairs: DataFrame) -> None:
        self._verify(
            pairs.select(*LINE_KEY, *_EARLIER_LINE_KEY)
            .distinct()
            .withColumn("has_others", lit(False))
        )

    def _verify(self, pairs: DataFrame) -> int:
        """Record matched lines and unmatched lines that still have other candidates. Return the count of the latter."""
        pairs, metrics = materialize_with_metrics(
            compact_for_write(pairs), pairs=count("*")
        )
        self.n_verified += metrics["pairs"]
        limit, n_unresolved = self._limit, 0
        if metrics["pairs"] or not self._outcomes:
            is_similar_udf = make_text_udf(
                pairs.sparkSession,
                lambda left, right: _are_similar(left, right, limit),
                "boolean",
            )
            earlier_texts = self._wording.toDF(*_EARLIER_LINE_KEY, "earlier").join(
                pairs, _EARLIER_LINE_KEY
            )
            results = (
                self._wording.join(pairs, LINE_KEY)
                .join(earlier_texts, pairs.columns)
                .withColumn("similar", is_similar_udf("text", "earlier"))
                .filter("similar OR has_others")
                .select(*LINE_KEY, "similar")
            )
            results, metrics = materialize_with_metrics(
                compact_for_write(results), undecided=expr("count_if(NOT similar)")
            )
            self._outcomes.append(results)
            n_unresolved = metrics["undecided"]
        release(pairs)
        return n_unresolved


def _with_probe_order(postings: DataFrame) -> DataFrame:
    """Order posting lists by line hash. A line gets the same relative position in each, so its pairs deduplicate."""
    relative_position = shiftrightunsigned(xxhash64(*LINE_KEY), 16) / 2.0**48
    position = floor(relative_position * col("holders")).alias("turn")
    return postings.select(
        *_POSTING_LIST_KEY,
        position,
        *(col(name).alias(f"earlier_{name}") for name in _FILTER_COLUMNS),
    )


def _materialize_with_max_list_size(probes: DataFrame) -> tuple[DataFrame, int]:
    probes, metrics = materialize_with_metrics(
        compact_for_write(probes), longest=zeroifnull(F.max("holders"))
    )
    return probes, metrics["longest"]


def _closest_candidates(pairs: DataFrame) -> DataFrame:
    """Return each line's closest candidate by Hamming distance, with ``has_others`` set if it has more candidates."""
    rank = shiftleft(col("differing").cast("bigint"), 48) + shiftrightunsigned(
        xxhash64(*_EARLIER_LINE_KEY), 16
    )
    has_multiple_docs, has_multiple_lines = (
        F.min(name) != F.max(name) for name in _EARLIER_LINE_KEY
    )
    return pairs.groupBy(LINE_KEY).agg(
        *(min_by(name, rank).alias(name) for name in _EARLIER_LINE_KEY),
        (has_multiple_docs | has_multiple_lines).alias("has_others"),
    )


def _are_similar(
    left_texts: pa.Array, right_texts: pa.Array, limit: JaccardThreshold
) -> np.ndarray:
    counts = []
    for pair in zip(
        *(texts.cast(pa.binary()).to_pylist() for texts in (left_texts, right_texts))
    ):
        left_words, right_words = (set(text.lower().split()) for text in pair)
        counts.append(
            (len(left_words & right_words), len(left_words), len(right_words))
        )
    return limit.reached(*np.array(counts).T)
