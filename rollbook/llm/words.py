"""Vectorized word splitting and hashing on raw UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import lengths_to_offsets, mix64, concat_ranges, segment_sums

WHITE_SPACE = b" \t\n\v\f\r"

_ALL_BITS = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            unused_bits = 8 * np.maximum(8 - (ends - starts), 0)
            return uint64_view[starts] & (_ALL_BITS >> unused_bits.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = mix64(read_chunks(self.starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        chunk_ids = concat_ranges(1, tail_counts)
        tail_chunks = read_chunks(
            np.repeat(self.starts[long_words], tail_counts) + 8 * chunk_ids,
            np.repeat(self.ends[long_words], tail_counts),
        )
        hashes[long_words] += segment_sums(
            mix64(tail_chunks ^ mix64(chunk_ids.view(np.uint64))),
            lengths_to_offsets(tail_counts),
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the selected words, each prefixed with a space, and their lengths including the space."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        data = self.data[concat_ranges(self.starts[indices] - 1, lengths)]
        data[lengths_to_offsets(lengths)[:-1]] = ord(" ")
        return data, lengths


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the newline-terminated texts and their offsets. Nulls are treated as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on ``separators``, which must be ASCII and include the newline character."""
    data, offsets = encode_utf8(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
