"""Normalization and fuzzy matching of personal names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    get,
    greatest,
    instr,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
)

# A Hangul syllable's code point is computed from its jamo: leading consonant, vowel and optional trailing consonant.
_SYLLABLE_BASE = 0xAC00
_LEAD_BASE = 0x1100
_VOWEL_BASE = 0x1161
_TRAIL_BASE = 0x11A7
_VOWELS, _TRAILS = 21, 28
_LEAD_AND_VOWEL = r"[\x{1100}-\x{1112}][\x{1161}-\x{1175}]"
_TRAIL = r"[\x{11A8}-\x{11C2}]"


def name_words(name: Column) -> Column:
    """Normalize a name in any script to lowercase, single-spaced words without accents or punctuation.

    Characters such as ``ß`` and ``ﬁ`` are expanded to multiple letters, and Hangul jamo are composed.
    """
    replacements, expansions = _build_letter_mappings()
    folded = translate(name, "".join(replacements), "".join(replacements.values()))
    expansion_values = split(lit(";".join(expansions.values())), ";")

    def normalize_token(token: Column) -> Column:
        expanded = get(expansion_values, instr(lit("".join(expansions)), token) - 1)
        return coalesce(
            when(length(token) > 1, _compose_syllable(token)).when(
                F.ascii(token) > 127, expanded
            ),
            token,
        )

    tokens = regexp_extract_all(folded, lit(f"(?s){_LEAD_AND_VOWEL}{_TRAIL}?|."), 0)
    is_normalized = (translate(name, "".join(expansions), "") == name) & ~folded.rlike(
        _LEAD_AND_VOWEL
    )
    folded = when(is_normalized, folded).otherwise(
        array_join(transform(tokens, normalize_token), "")
    )
    return trim(
        regexp_replace(
            regexp_replace(folded, r"[\p{Mn}\p{Cf}'’]", ""), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )


def sort_words(words: Column) -> Column:
    """Sort the words of a name so that comparisons ignore word order."""
    return array_join(sort_array(split(words, " ")), " ")


def typo_key(words: Column, position: Column) -> Column:
    """Hash a name with the character at 0-based ``position`` deleted. Names one typo apart share at least one key."""
    return xxhash64(concat(F.left(words, position), substr(words, position + 2)))


def is_one_typo(left: Column, right: Column, position: Column) -> Column:
    """Return whether names differ by one insertion, deletion or substitution, or an adjacent swap at ``position``."""
    transposed = overlay(
        left, reverse(substr(left, position + 1, lit(2))), position + 1
    )
    return (left != right) & (
        (levenshtein(left, right, 1) == 1) | (transposed == right)
    )


def _compose_syllable(jamo: Column) -> Column:
    lead, vowel, trail = (
        F.ascii(substring(jamo, position, 1)) for position in (1, 2, 3)
    )
    index = ((lead - _LEAD_BASE) * _VOWELS + vowel - _VOWEL_BASE) * _TRAILS + greatest(
        trail - _TRAIL_BASE, lit(0)
    )
    return decode(unhex(F.hex(index + _SYLLABLE_BASE)), "UTF-16BE")


@cache
def _build_letter_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Build one-to-one and one-to-many mappings from uppercase, accented and variant letters to their base forms."""
    replacements, expansions = {}, {}
    for letter in filter(str.isalpha, map(chr, range(0x10000))):
        decomposed = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", letter).casefold()
        )
        base = unicodedata.normalize(
            "NFC",
            "".join(char for char in decomposed if unicodedata.category(char) != "Mn"),
        )
        if base and base != letter:
            (replacements if len(base) == 1 and ord(base) < 0x10000 else expansions)[
                letter
            ] = base
    return replacements, expansions
