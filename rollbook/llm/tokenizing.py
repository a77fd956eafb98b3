"""Encode texts as token ids using a public tokenizer file."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    slice_by_weight,
    segment_sums,
)
from rollbook.llm.words import Words, split_words

_REMEMBERED_IDS = 12_000_000
_BYTES_PER_CALL = 2000

# Separator between words encoded in a single call, used to find where each word's ids end.
_MARK = "~"


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, path: Path | str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the token count of each text."""
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call, since batching would make every task start a thread for each core on the machine.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once using a bounded cache. About ten times as fast as ``TextEncoder``.

    Produces identical ids for tokenizers that discard whitespace and never merge across it, and rejects any others.
    """

    def __init__(self, path: Path | str):
        super().__init__(path)
        text_ids, _ = self._encode_each([f" Some {_MARK}\n\twords,  here "])
        word_ids, lengths = self._encode_each(["Some", _MARK, "words,", "here"])
        if lengths[1] != 1 or not np.array_equal(text_ids, word_ids):
            raise ValueError(f"{path} does not encode word by word; use TextEncoder.")
        self._mark_id = word_ids[lengths[0]]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > _REMEMBERED_IDS:
            self._forget()
        words = split_words(texts)
        hashes, word_indices, inverse = factorize(words.hashes())
        self._learn(words, hashes, word_indices)
        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][inverse]
        lengths = self._lengths[cache_indices].astype(np.int64)[inverse]
        return self._ids[concat_ranges(starts, lengths)], segment_sums(
            lengths, words.bounds
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(
        self, words: Words, hashes: np.ndarray, word_indices: np.ndarray
    ) -> None:
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")
        if not is_new.any():
            return
        data, sizes = words.spelled(word_indices[is_new])
        word_strings = data.tobytes().decode(errors="replace").split(" ")[1:]
        encoded_batches = [
            self._encode_words(word_strings[part])
            for part in slice_by_weight(sizes, _BYTES_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._starts = np.insert(
            self._starts,
            positions[is_new],
            len(self._ids) + lengths_to_offsets(lengths)[:-1],
        )
        self._lengths = np.insert(self._lengths, positions[is_new], lengths)
        self._ids = np.append(self._ids, ids)

    def _encode_words(self, word_strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._encode_each([f" {_MARK} ".join([*word_strings, ""])])
        separator_indices = np.flatnonzero(ids == self._mark_id)
        if len(separator_indices) != len(word_strings):
            return self._encode_each(word_strings)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )
