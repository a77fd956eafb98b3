"""Convert texts to word shape sequences and extract tagger features from each token's context window.

A token is a run of letters and digits, a run of other non-ASCII characters, an ASCII punctuation mark, or a newline.
Its shape encodes its character pattern and whether it follows whitespace. A few cue words have dedicated shapes.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import extend_hashes, mix64
from rollbook.llm.words import Words, split_words, encode_utf8

N_FEATURES = 1 << 18

# Context words that indicate the type of a nearby number or address.
CUES = {
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov info",
    "phone cue": "phone telephone tel mobile cell fax call telefon téléphone teléfono",
    "card cue": "card visa mastercard amex karte carte tarjeta",
    "host cue": "ip host server client",
    "other cue": "version release build section isbn doi order invoice ticket id timestamp",
}
_MARKS = "\n.,-+()[]@:/_="
_LONGEST_NUMBER = 20
_CLASSES = [
    "edge",
    "lower",
    "Capital",
    "UPPER",
    "short hex",
    "mixed",
    "long mixed",
    "other script",
    "other mark",
]
_SHAPES = {
    name: shape_id
    for shape_id, name in enumerate(
        [*_CLASSES, *_MARKS, *CUES, *range(1, _LONGEST_NUMBER + 1)]
    )
}

# A token and this many neighbours on each side are packed into one 64-bit integer, at seven bits per shape.
_CONTEXT_RADIUS = 4
_SHAPE_BITS = 7
_SPACE_FLAG = 1 << (_SHAPE_BITS - 1)

# Coarse shapes collapse all words into one class, and all numbers of up to three digits into another.
_SHAPE_EQUIVALENTS = {**dict.fromkeys(["Capital", "UPPER", *CUES], "lower"), 2: 1, 3: 1}
_COARSE_SHAPES = np.arange(2 * _SPACE_FLAG, dtype=np.uint64)
_COARSE_SHAPES[[_SHAPES[name] for name in _SHAPE_EQUIVALENTS]] = [
    _SHAPES[name] for name in _SHAPE_EQUIVALENTS.values()
]
_COARSE_SHAPES[_SPACE_FLAG:] = _COARSE_SHAPES[:_SPACE_FLAG] + np.uint64(_SPACE_FLAG)

_SPACE, _WORD, _OTHER_SCRIPT, _MARK = range(4)
_KIND_OF_BYTE = bytes(
    (
        _WORD
        if byte > 127 or chr(byte).isalnum()
        else _MARK if chr(byte) in string.punctuation + "\n" else _SPACE
    )
    for byte in range(256)
)
_SHAPE_BY_FIRST_BYTE = np.array(
    [
        (
            _SHAPES.get(chr(byte), _SHAPES["other mark"])
            if _KIND_OF_BYTE[byte] == _MARK
            else _SHAPES["Capital" if chr(byte) in string.ascii_uppercase else "lower"]
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ShapedTokens:
    """The shape window centred on token ``i`` is ``windows[window_of[i]]``. Prose has few distinct windows."""

    tokens: Words
    windows: np.ndarray
    window_of: np.ndarray
    text_starts: np.ndarray

    def features(self) -> np.ndarray:
        """Return each window's hashed positional features: short shape n-grams and longer coarse shape n-grams."""
        shifts = np.arange(2 * _CONTEXT_RADIUS + 1, dtype=np.uint64) * np.uint64(
            _SHAPE_BITS
        )
        shapes = (self.windows[:, None] >> shifts) & np.uint64(2 * _SPACE_FLAG - 1)
        features = []
        for seed, (shape_ids, sizes) in enumerate(
            [(shapes, (1, 2, 3)), (_COARSE_SHAPES[shapes], (3, 5, 7))]
        ):
            ngram_hashes = mix64(shifts + np.uint64(seed))
            for size in range(1, max(sizes) + 1):
                ngram_hashes = extend_hashes(
                    ngram_hashes[..., : len(shifts) - size + 1],
                    shape_ids[:, size - 1 :],
                )
                features += [ngram_hashes] if size in sizes else []
        return (np.hstack(features) % np.uint64(N_FEATURES)).astype(np.int32)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.tokens.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def shape_tokens(texts: pa.Array) -> ShapedTokens:
    """Tokenize texts and build shape windows. Each text ends in a newline token, and windows never span texts."""
    data, text_starts = encode_utf8(texts)
    byte_classes = np.frombuffer(bytearray(data).translate(_KIND_OF_BYTE), np.uint8)
    wide_starts = np.flatnonzero(data >= 0xE2)
    byte_classes[
        np.concatenate(
            [
                wide_starts,
                wide_starts + 1,
                wide_starts + 2,
                wide_starts[data[wide_starts] >= 0xF0] + 3,
            ]
        )
    ] = _OTHER_SCRIPT
    boundaries = np.flatnonzero(
        (np.diff(byte_classes, prepend=np.uint8(_SPACE)) != 0) | (byte_classes == _MARK)
    )
    non_space_indices = np.flatnonzero(byte_classes[boundaries] != _SPACE)
    starts = boundaries[non_space_indices]
    ends = np.append(boundaries, len(data))[non_space_indices + 1]
    tokens = Words(
        encode_utf8(pc.ascii_lower(texts))[0],
        starts,
        ends,
        np.searchsorted(starts, text_starts),
    )

    shapes = _compute_shapes(data, tokens)
    shapes[byte_classes[starts] == _OTHER_SCRIPT] = _SHAPES["other script"]
    shapes |= (data[starts - 1] <= ord(" ")) * np.uint8(_SPACE_FLAG)
    padded = np.insert(
        shapes, np.repeat(tokens.bounds, _CONTEXT_RADIUS), _SHAPES["edge"]
    )
    windows = np.zeros(len(padded) - 2 * _CONTEXT_RADIUS, np.uint64)
    for offset in range(2 * _CONTEXT_RADIUS + 1):
        windows <<= np.uint64(_SHAPE_BITS)
        windows |= padded[offset : offset + len(windows)]
    window_ids, unique_windows = pd.factorize(
        windows[padded[_CONTEXT_RADIUS:-_CONTEXT_RADIUS] != _SHAPES["edge"]]
    )
    return ShapedTokens(tokens, unique_windows, window_ids, text_starts)


def _compute_shapes(data: np.ndarray, tokens: Words) -> np.ndarray:
    starts = tokens.starts
    lengths = tokens.ends - tokens.starts
    shapes = _SHAPE_BY_FIRST_BYTE[data[starts]]
    capitalized = np.flatnonzero((shapes == _SHAPES["Capital"]) & (lengths > 1))
    shapes[
        capitalized[
            _SHAPE_BY_FIRST_BYTE[data[starts[capitalized] + 1]] == _SHAPES["Capital"]
        ]
    ] = _SHAPES["UPPER"]

    cues = split_words(pa.array(list(CUES.values())))
    cue_ids = pd.Index(cues.hashes()).get_indexer(tokens.hashes())
    shapes[cue_ids >= 0] = np.repeat(
        [_SHAPES[name] for name in CUES], np.diff(cues.bounds)
    )[cue_ids[cue_ids >= 0]]

    digit_offsets = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    digit_tokens, digit_counts = np.unique(
        np.searchsorted(starts, digit_offsets, "right") - 1, return_counts=True
    )
    sizes = lengths[digit_tokens]
    prefix_bytes = tokens.data[
        starts[digit_tokens, None] + np.minimum(np.arange(4), sizes[:, None] - 1)
    ]
    shapes[digit_tokens] = np.select(
        [
            digit_counts == sizes,
            (sizes <= 4) & (prefix_bytes <= ord("f")).all(axis=1),
            sizes < _LONGEST_NUMBER,
        ],
        [
            _SHAPES[1] - 1 + np.minimum(sizes, _LONGEST_NUMBER),
            _SHAPES["short hex"],
            _SHAPES["mixed"],
        ],
        _SHAPES["long mixed"],
    )
    return shapes
