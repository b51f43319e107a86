"""Checksums for comparing groups of rows without collecting or shuffling the rows themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row hashes are summed in chunks of this many bits, so a bigint fits the sum of 2**43 rows.
_CHUNK_BITS = 20


def content_checksum(columns: Sequence[str]) -> Column:
    """Aggregate string columns into an order-independent, duplicate-sensitive checksum.

    Sums two differently seeded hashes of each row, which allows partial aggregation before the
    shuffle. The collision probability is about 1 in 2**120. Nulls are treated as empty strings.
    """
    values = [F.coalesce(name, F.lit("")) for name in columns]
    hash_chunks = (
        F.shiftright(F.xxhash64(F.lit(seed), *values), n * _CHUNK_BITS).bitwiseAND(
            2**_CHUNK_BITS - 1
        )
        for seed in range(2)
        for n in range(64 // _CHUNK_BITS)
    )
    return F.array(*map(F.sum, hash_chunks))
