"""Candidate filters for an exact Jaccard similarity join, as built-in column expressions.

The prefix, length and positional filters follow Xiao et al. (2008), and the parity bitmap filter
follows Sandes et al. (2017). None of them ever rejects a pair that meets the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many tokens, the differences allowed in a match start to saturate a 64-bit bitmap.
_LARGE_SET_SIZE = 96
# Spark compiles plain expressions but interprets lambdas, so unroll the loop for this many tokens.
_UNROLL_LIMIT = 64
# Enough bits for any array index.
_POSITION_BITS = 31


class JaccardFilters:
    """Jaccard join filters for sets stored as ascending arrays of long tokens, rarest first.

    Set elements may collide on a token, which then appears once per element. Collisions can only
    add false positives.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._class_width = math.log(max(2, 1.5 / threshold))

    def summary(self, tokens: Column) -> dict[str, Column]:
        """Return the columns the filters need: ``size``, ``prefix`` and two parity bitmaps."""
        size = F.size(tokens).cast("long")
        one = F.lit(1).cast("long")
        return {
            "size": size,
            "parity": _parity_bitmap(tokens, lambda token: one),
            "half_parity": F.when(
                size > _LARGE_SET_SIZE, _parity_bitmap(tokens, one.bitwiseAND)
            ),
            "prefix": F.slice(
                tokens, 1, (size - self._least_overlap(size) + 1).cast("int")
            ),
        }

    def postings(
        self, summary_df: DataFrame, min_common_token: int, *columns: str
    ) -> DataFrame:
        """Explode each prefix into postings with a ``token``, its ``place`` and its ``bucket``.

        Tokens at or above ``min_common_token`` get one bucket per size class, and two sets join in
        the smaller set's bucket. A set is only posted to the size classes it can still match from
        the token's position onward. For rarer tokens, the extra rows would cost more than the
        comparisons they save. Buckets come directly from a generator so that both sides of a
        self-join reuse one shuffle.

        Every comparison reads these columns, so they are few and non-nullable: ``place`` packs the
        set size into the high bits and the token position into the low bits.
        """
        size = F.col("size")
        token = F.col("token")
        position = F.col("position")
        sets_df = summary_df.withColumn(
            "lowest_class", self._size_class(self._least_overlap(size))
        )
        exploded_df = sets_df.select(
            "*", F.posexplode("prefix").alias("position", "token")
        )
        max_total_size = F.floor(
            (size - position) * (self._whole + self._part) / self._part
        )
        highest_class = self._size_class(F.least(size, max_total_size - size))
        first_bucket, last_bucket = (
            F.when(token < min_common_token, token).otherwise(token + size_class)
            for size_class in (F.col("lowest_class"), highest_class)
        )
        packed = F.shiftleft(size, _POSITION_BITS) + position
        fields = {
            "place": packed,
            "parity": F.col("parity"),
            "half_parity": F.col("half_parity"),
        }
        filter_cols = [
            F.coalesce(value, F.lit(0)).alias(name) for name, value in fields.items()
        ]
        bucket = F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket")
        return exploded_df.select(*columns, *filter_cols, "token", bucket)

    def may_match(self, left_alias: str, right_alias: str) -> Column:
        """Build the join condition for postings. True matches pass at their first shared token."""

        def col_pair(name: str) -> tuple[Column, Column]:
            return F.col(f"{left_alias}.{name}"), F.col(f"{right_alias}.{name}")

        def xor(name: str) -> Column:
            left_bitmap, right_bitmap = col_pair(name)
            return left_bitmap.bitwiseXOR(right_bitmap)

        (left_bucket, right_bucket), packed_cols = col_pair("bucket"), col_pair("place")
        left_size, right_size = (
            F.shiftright(packed, _POSITION_BITS) for packed in packed_cols
        )
        left_pos, right_pos = (
            packed.bitwiseAND(2**_POSITION_BITS - 1) for packed in packed_cols
        )
        numerator = self._part
        denominator = self._whole
        total_size = left_size + right_size

        def is_within_bound(distance: Column) -> Column:
            return distance * (denominator + numerator) <= total_size * (
                denominator - numerator
            )

        half_xor = xor("half_parity")
        full_xor = xor("parity")
        min_size = F.least(left_size, right_size)
        parity_ok = is_within_bound(F.bit_count(full_xor))
        split_distance = F.bit_count(half_xor) + F.bit_count(
            half_xor.bitwiseXOR(full_xor)
        )
        half_parity_ok = (min_size <= _LARGE_SET_SIZE) | is_within_bound(split_distance)
        length_ok = (
            min_size * denominator >= F.greatest(left_size, right_size) * numerator
        )
        max_overlap = F.least(left_size - left_pos, right_size - right_pos)
        position_ok = max_overlap * (denominator + numerator) >= total_size * numerator
        return (
            (left_bucket == right_bucket)
            & parity_ok
            & half_parity_ok
            & length_ok
            & position_ok
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether the Jaccard similarity of two full sets meets the threshold."""
        size = F.size(left).cast("long")
        # For similar sets, the difference is much smaller to build than the intersection.
        overlap = size - F.size(F.array_except(left, right))
        total_size = size + F.size(right)
        return overlap * (self._whole + self._part) >= total_size * self._part

    def _least_overlap(self, size: Column) -> Column:
        return F.ceil(size * self._part / self._whole)

    def _size_class(self, size: Column) -> Column:
        return F.floor(F.log(size) / self._class_width)


def _parity_bitmap(tokens: Column, bit_func: Callable[[Column], Column]) -> Column:
    """XOR ``bit_func(token)``, either 0 or 1, into a bitmap at each token's hashed position.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """

    def to_mask(token: Column) -> Column:
        # Shifting a long uses only the lowest six bits of the shift distance.
        return F.call_function("shiftleft", bit_func(token), F.hash(token))

    size, zero = F.size(tokens), F.lit(0).cast("long")
    tail = F.slice(tokens, _UNROLL_LIMIT + 1, size)
    bitmap = F.aggregate(tail, zero, lambda acc, token: acc.bitwiseXOR(to_mask(token)))
    for i in range(_UNROLL_LIMIT):
        bitmap = bitmap.bitwiseXOR(F.when(size > i, to_mask(tokens[i])).otherwise(zero))
    return bitmap
