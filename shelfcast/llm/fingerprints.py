"""A homomorphic multiset hash of a text's paragraphs, built from native Spark expressions.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is the sum of those vectors
modulo a power of two (Bellare and Micciancio, 1997). Fingerprints are therefore independent of
paragraph order, and can be updated incrementally by adding or subtracting a paragraph's vector
without rereading the document.

Vector entries are small and zero-centred, so a fingerprint is also a random projection of the
multiset and supports similarity estimation as well as equality checks. Fingerprints resist
accidental collisions but are not cryptographically secure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.units import floor_at_zero
from shelfcast.llm.columns import bind, coalesce_empty

NUM_DIMENSIONS = 64
DIMENSION_BITS = 32
MODULUS = 1 << DIMENSION_BITS
_HEX_DIGITS = DIMENSION_BITS // 4


def compute_fingerprint(text: Column | str) -> Column:
    """Compute a vector of ``NUM_DIMENSIONS`` sums, treating each non-empty line as a paragraph.

    Every occurrence of a repeated paragraph counts. Null or empty text produces a zero vector.
    """
    paragraphs = F.array_remove(F.split(coalesce_empty(text), "\n"), "")
    return F.aggregate(
        paragraphs,
        F.array_repeat(F.lit(0).cast("bigint"), NUM_DIMENSIONS),
        lambda acc, paragraph: F.zip_with(
            acc, _paragraph_vector(paragraph), lambda a, b: a + b
        ),
        lambda acc: F.transform(acc, lambda x: F.pmod(x, MODULUS)),
    )


def _paragraph_vector(paragraph: Column) -> Column:
    """Hash a paragraph to a vector with one odd integer in [-255, 255] per hash byte."""

    def hash_to_entries(hash_value: Column) -> Column:
        octets = (
            F.shiftright(hash_value, shift).bitwiseAND(0xFF)
            for shift in range(0, 64, 8)
        )
        return F.array(*(2 * octet - 0xFF for octet in octets))

    hashes = F.array(
        *(F.xxhash64(F.lit(seed), paragraph) for seed in range(NUM_DIMENSIONS // 8))
    )
    return F.flatten(F.transform(hashes, hash_to_entries))


def merge_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of the combined paragraphs of two fingerprinted texts."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + b, MODULUS))


def insert(fingerprint: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint."""
    return merge_fingerprints(fingerprint, compute_fingerprint(text))


def delete(fingerprint: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint."""
    return F.zip_with(
        fingerprint, compute_fingerprint(text), lambda a, b: F.pmod(a - b, MODULUS)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common.

    Equal fingerprints score 1. Unrelated ones score 0 with an error of about 1/8, floored at 0.
    Squared norms estimate paragraph counts, so the result approximates the Dice coefficient.
    """

    def to_signed(value: Column) -> Column:
        return (
            F.when(value >= MODULUS // 2, value - MODULUS)
            .otherwise(value)
            .cast("double")
        )

    def compute_dice(pairs: Column) -> Column:
        sq_distance = F.aggregate(
            pairs, F.lit(0.0), lambda acc, x: acc + (x.a - x.b) * (x.a - x.b)
        )
        sq_norm_sum = F.aggregate(
            pairs, F.lit(0.0), lambda acc, x: acc + x.a * x.a + x.b * x.b
        )
        return bind(
            1 - sq_distance / F.greatest(sq_norm_sum, F.lit(1.0)), floor_at_zero
        )

    pairs = F.zip_with(
        left,
        right,
        lambda a, b: F.struct(to_signed(a).alias("a"), to_signed(b).alias("b")),
    )
    return bind(pairs, compute_dice)


def to_hex(fingerprint: Column | str) -> Column:
    """Serialize a fingerprint as a fixed-length lowercase hex string."""
    hex_parts = F.transform(fingerprint, lambda x: F.lpad(F.hex(x), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(hex_parts, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Parse the output of ``to_hex``, so that a stored fingerprint can be updated."""
    hex_parts = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_parts, lambda x: F.conv(x, 16, 10).cast("bigint"))
