"""Order MinHash (Marçais et al., 2019): fingerprints that are sensitive to both reordered and edited text.

Each k-mer is tagged with its occurrence number, so repetition affects the result. Each signature slot samples the few
tagged k-mers with the lowest hashes and hashes them in text order. Two texts match in a slot when they share those
k-mers in the same order, which becomes less likely as their edit distance grows.

Hashing every k-mer once per slot would be slow. As in fast similarity sketching (Dahlgaard et al., 2017), each k-mer
is instead assigned to one slot per round, and earlier rounds sort first. Only short texts need more than one round.
The implementation uses only column expressions, so it needs no shuffle and runs entirely in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.columns import let

# Token patterns for k-mers. Both split scripts without spaces (Thai to Myanmar, kana and Han) into single characters.
WORD_PATTERN = r"[^\s\x{0E00}-\x{109F}\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

_HEX_DIGITS = 8

# Sorting integers is much faster than sorting structs, so the token position is packed into the low bits of the hash.
# This is enough bits to index any Spark array of 64-bit integers.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Oversampling factor. At this value, about 2% of slots get fewer samples than requested.
_DRAWS_PER_SAMPLE = 3


@dataclass(frozen=True)
class OrderMinHash:
    """A signature of ``slots`` hashes over ``picks`` k-mers each; a k-mer is ``k`` consecutive matches of ``unit``."""

    k: int = 2
    picks: int = 2
    slots: int = 64
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or not 1 <= self.picks <= 8
            or self.slots not in (2, 4, 8, 16, 32, 64, 128, 256)
        ):
            raise ValueError(
                "Order MinHash needs k of at least 1, 1 to 8 picks, and 2, 4, 8 ... or 256 slots."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a fingerprint with eight hex digits per slot. Text that is null or has no tokens counts as empty."""
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.unit), 0)
        return lower(array_join(let(let(tokens, self._kmers), self._signature), ""))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching slots in two fingerprints (0 to 1), or null if either is null."""
        pattern = lit(f".{{{_HEX_DIGITS}}}")
        matches = zip_with(
            *(regexp_extract_all(col, pattern, 0) for col in (left, right)),
            lambda a, b: a == b,
        )
        return array_size(array_remove(matches, False)) / self.slots

    def _kmers(self, tokens: Column) -> Column:
        """Hash the k-mer starting at each token. Trailing k-mers are truncated so that every token starts one."""
        return transform(
            tokens,
            lambda token, i: xxhash64(
                token, *(get(tokens, i + n) for n in range(1, self.k))
            ),
        )

    def _signature(self, kmers: Column) -> Column:
        slot_shift = 64 - self.slots.bit_length()
        by_hash = sort_array(
            transform(kmers, lambda kmer, position: _with_position(kmer, position))
        )
        draws = let(
            let(by_hash, _rehash_repeated_kmers),
            lambda tagged_kmers: self._throws(tagged_kmers, slot_shift),
        )

        def hash_slot(slot: Column, ranked: Column) -> Column:
            candidates = F.slice(
                ranked,
                _count_below(ranked, shiftleft(slot, slot_shift)) + 1,
                self.picks,
            )
            in_slot = F.filter(
                candidates, lambda draw: shiftright(draw, slot_shift) == slot
            )
            pairs = transform(
                in_slot,
                lambda draw: array(
                    draw.bitwiseAND(_POSITION_MASK), _without_position(draw)
                ),
            )
            samples = transform(sort_array(pairs), lambda pair: pair[1])
            # An empty slot falls back to hashing all k-mers, so it only matches for identical texts.
            slot_hash = let(
                samples,
                lambda hashes: F.hash(
                    slot, when(size(hashes) > 0, hashes).otherwise(kmers)
                ),
            )
            return lpad(
                F.hex(slot_hash.cast("bigint").bitwiseAND(0xFFFFFFFF)), _HEX_DIGITS, "0"
            )

        slots = sequence(lit(0).cast("bigint"), lit(self.slots - 1).cast("bigint"))
        return let(
            sort_array(draws),
            lambda ranked: transform(slots, lambda slot: hash_slot(slot, ranked)),
        )

    def _throws(self, tagged_kmers: Column, slot_shift: int) -> Column:
        """Return draws packed into non-negative integers. From high bits to low: slot, round, hash, token position."""
        min_draws = _DRAWS_PER_SAMPLE * self.picks * self.slots
        round_shift = slot_shift - min_draws.bit_length()
        hash_mask = (
            (1 << 63) - (1 << slot_shift) + (1 << round_shift) - (1 << _POSITION_BITS)
        )
        last_round = floor((min_draws - 1) / greatest(size(tagged_kmers), lit(1)))

        def draw_round(round_bits: Column) -> Column:
            def encode_draw(kmer: Column) -> Column:
                hash_bits = xxhash64(_without_position(kmer), round_bits).bitwiseAND(
                    hash_mask
                )
                return hash_bits.bitwiseOR(round_bits).bitwiseOR(
                    kmer.bitwiseAND(_POSITION_MASK)
                )

            return transform(tagged_kmers, encode_draw)

        rounds = sequence(
            lit(0).cast("bigint"),
            shiftleft(last_round, round_shift),
            lit(1 << round_shift),
        )
        return flatten(transform(rounds, draw_round))


def fingerprint_documents(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a deterministic ``fingerprint`` column computed from the full text. Null texts are treated as empty."""
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def _rehash_repeated_kmers(by_hash: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number, so that every occurrence has a distinct hash."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        is_repeat = _without_position(get(by_hash, index - 1)) == _without_position(
            kmer
        )
        occurrence = index - _count_below(by_hash, _without_position(kmer))
        rehashed = _with_position(
            xxhash64(_without_position(kmer), occurrence),
            kmer.bitwiseAND(_POSITION_MASK),
        )
        return when(is_repeat, rehashed).otherwise(kmer)

    return transform(by_hash, rehash_if_repeated)


def _count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_exponent = log2(size(sorted_values) + 1).cast("int")
    return aggregate(sequence(max_exponent, lit(0), lit(-1)), lit(0), advance)


def _with_position(hash_value: Column, position: Column) -> Column:
    return _without_position(hash_value).bitwiseOR(position)


def _without_position(hash_value: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK)
