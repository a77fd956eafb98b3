"""Detect training documents that contain benchmark test items.

The items are indexed, and each document passage is run as a BM25 query against the index. Candidate items are verified
by measuring how much of their question and answer appears in the text around the passage. The index is broadcast, so
matching needs no shuffle of the documents. Matching ignores case and ASCII punctuation.
"""

import string
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substr,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    extend_hashes,
    segment_ids,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from rollbook.llm.bm25 import BlockMaxIndex
from rollbook.llm.tasks import repartition_if_small, make_text_udf
from rollbook.llm.words import Words, split_words
from rollbook.operators.changes import union_all
from rollbook.sources.scratch import materialize, release

# Bytes of item text per index, which limits collect and broadcast sizes. Larger item sets take multiple passes.
INDEX_BYTES = 8 << 20

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_LEAKS_SCHEMA = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double, quoted: boolean>>"


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: a text must match ``quote_words`` consecutive words of an item, or ``min_overlap`` of its words.

    A word matches if it is part of a shared sequence of ``ngram`` words. Matches totalling fewer than ``min_words``
    words are treated as coincidental, unless they cover the whole item.
    """

    quote_words: int = 13
    min_overlap: float = 0.5
    ngram: int = 4
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.ngram <= self.min_words <= self.quote_words
            and 0 < self.min_overlap <= 1
        ):
            raise ValueError(
                "A rule needs 1 <= ngram <= min_words <= quote_words and an overlap above 0 and up to 1."
            )

    def words_needed(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            lengths,
            np.maximum(
                self.min_words, np.ceil(lengths * self.min_overlap).astype(np.int64)
            ),
        )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer is the last sentence, or empty if there is only one."""
    question = regexp_extract("text", r"(?s)^.*[.?!:\n]\s*(?<=\s)(?=\S)", 0)
    end = when(question != "", length(question)).otherwise(length("text"))
    return benchmark.select(
        "item_id",
        left("text", end).alias("question"),
        substr("text", end + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per (document, leaked item) pair, given ``items`` with ``item_id``, ``question`` and ``answer``.

    The output columns are ``doc_id``, ``item_id``, ``bm25`` (the best passage score), ``question_overlap`` and
    ``answer_overlap`` (the fraction of words matched, or null if that part has no words), and a ``quoted`` flag.
    Contiguous leaks are always found. Fragmented leaks are found if a passage scores as high as a contiguous one would.

    Null texts are treated as empty, and items with no words never match. Items are deduplicated, but duplicate
    documents are reported separately.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return union_all(
        [
            texts.select("doc_id", inline(leaks))
            for leaks in _build_search_columns(items, rule, index_bytes)
        ]
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, leaving the rest unchanged. If ``items`` is empty, keep all rows."""
    *earlier_searches, last_search = _build_search_columns(items, rule, index_bytes)
    clean_docs = repartition_if_small(docs).select("*")
    for leaks in earlier_searches:
        previous_docs = clean_docs
        clean_docs = materialize(clean_docs.where(F.size(leaks) == 0))
        release(previous_docs)
    return clean_docs.where(F.size(last_search) == 0)


def _build_search_columns(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> list[Column]:
    """Shard the items into broadcast indexes and return one column per shard listing the leaks found in ``text``."""
    spark = items.sparkSession
    text_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(col("item_id").cast("bigint"), *text_cols).distinct()
    total_bytes = (
        items.agg(
            F.sum(octet_length("question") + octet_length("answer") + 16)
        ).first()[0]
        or 0
    )
    n_shards = total_bytes // index_bytes + 1

    def search_shard(shard_id: int) -> Column:
        shard = items.where(pmod(xxhash64(*items.columns), lit(n_shards)) == shard_id)
        index = spark.sparkContext.broadcast(_ItemIndex(shard.toArrow(), rule))
        return make_text_udf(
            spark, lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA
        )("text")

    return [search_shard(shard_id) for shard_id in range(n_shards)]


class _ItemIndex:
    """BM25 item index. Items and documents use overlapping windows, so any quotation fits in one window of each."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        words = _tokenize(pc.binary_join_element_wise(questions, answers, " "))
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._question_words = np.diff(_tokenize(questions).bounds)
        self._needed = rule.words_needed(np.diff(words.bounds))
        vocabulary, terms = np.unique(self._hashes, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)

        item_indices, starts, lengths = self._windows(
            words.bounds, 5 * rule.quote_words
        )
        # Short entries have high term weights, so grouping them together inflates fewer block-max scores.
        order = np.lexsort((self._hashes[starts], lengths))
        self._item_of = item_indices[order]
        starts = starts[order]
        lengths = lengths[order]
        run_lengths = np.minimum(self._needed[self._item_of], rule.quote_words)
        self._index = (
            BlockMaxIndex(terms[concat_ranges(starts, lengths)], lengths, run_lengths)
            if len(lengths)
            else None
        )

    def leaks(self, texts: pa.Array) -> list[list[dict[str, Any]]]:
        results: list[list[dict[str, Any]]] = [[] for _ in range(len(texts))]
        if self._index is None:
            return results
        words = _tokenize(texts)
        hashes = words.hashes()
        text_indices, starts, lengths = self._windows(
            words.bounds, 3 * self._rule.quote_words
        )
        terms = self._vocabulary.get_indexer(hashes)[concat_ranges(starts, lengths)]
        queries = sorted_distinct((segment_ids(lengths) << 32 | terms)[terms >= 0])
        passages, entries, scores = self._index.search(
            queries >> 32, queries & 0xFFFFFFFF
        )

        pair_keys = text_indices[passages] * len(self._ids) + self._item_of[entries]
        order = np.argsort(pair_keys)
        for hits in filter(len, np.split(order, run_offsets(pair_keys[order]))):
            text_index, item_index = divmod(pair_keys[hits[0]], len(self._ids))
            margin = self._bounds[item_index + 1] - self._bounds[item_index]
            start = max(starts[passages[hits]].min() - margin, words.bounds[text_index])
            last_passage = passages[hits].max()
            stop = min(
                starts[last_passage] + lengths[last_passage] + margin,
                words.bounds[text_index + 1],
            )
            if leak := self._verify(item_index, hashes[start:stop]):
                results[text_index].append(
                    {
                        "item_id": self._ids[item_index],
                        "bm25": scores[hits].max(),
                        **leak,
                    }
                )
        return results

    def _verify(
        self, item_index: int, text_hashes: np.ndarray
    ) -> dict[str, Any] | None:
        item_hashes = self._hashes[
            self._bounds[item_index] : self._bounds[item_index + 1]
        ]

        def match_ngrams(size: int) -> np.ndarray:
            return np.isin(
                _ngram_hashes(item_hashes, size), _ngram_hashes(text_hashes, size)
            )

        size = min(self._rule.ngram, len(item_hashes))
        match_mask = np.convolve(match_ngrams(size), np.ones(size)) > 0
        if match_mask.sum() < min(self._needed[item_index], self._rule.quote_words):
            return None
        quoted = bool(match_ngrams(min(self._rule.quote_words, len(item_hashes))).any())
        if not quoted and match_mask.sum() < self._needed[item_index]:
            return None
        parts = np.split(match_mask, [self._question_words[item_index]])
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None for part in parts
        )
        return {
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "quoted": quoted,
        }

    def _windows(
        self, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset and length of each sliding window of up to ``size`` words."""
        lengths = np.diff(offsets)
        stride = size - self._rule.quote_words + 1
        counts = np.where(
            lengths > 0, np.maximum(0, -((size - lengths) // stride)) + 1, 0
        )
        text_indices = segment_ids(counts)
        starts = offsets[text_indices] + concat_ranges(0, counts) * stride
        return (
            text_indices,
            starts,
            np.minimum(size, offsets[text_indices + 1] - starts),
        )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    ngrams = hashes[: max(len(hashes) - size + 1, 0)]
    for offset in range(1, size):
        ngrams = extend_hashes(ngrams, hashes[offset : offset + len(ngrams)])
    return ngrams
