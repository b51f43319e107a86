"""MinHash signatures of word shingles and Jaccard verification of candidate document pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SHINGLE_BATCH_SIZE = 512
# Reject a pair whose estimated similarity is this many standard deviations below the threshold.
_SIGNATURE_TOLERANCE = 5


class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or the whole text if shorter, stored as a 64-bit hash. A signature holds the
    minima of ``bands * rows`` multiply-add-shift hashes. With the defaults, the false negative rate
    is about four in a million at the threshold, and far lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bands: int = 32,
        rows: int = 5,
        seed: int = 0,
    ) -> None:
        self.shingle_words = shingle_words
        self.bands = bands
        self.rows = rows
        self._part, self._whole = Fraction(str(threshold)).as_integer_ratio()
        n_hashes = bands * rows
        rng = np.random.default_rng(seed)
        self._factors, self._addends = rng.integers(
            2**64, size=(2, n_hashes, 1), dtype=np.uint64
        )
        self._place_factors = (
            rng.integers(2**64, size=shingle_words, dtype=np.uint64) | 1
        )
        std_dev = math.sqrt(n_hashes * threshold * (1 - threshold))
        self._least_agreement = n_hashes * threshold - _SIGNATURE_TOLERANCE * std_dev

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return words
        factors = self._place_factors[: len(words)]
        count = len(words) - len(factors) + 1
        hashes = np.sort(
            sum(words[i : i + count] * factor for i, factor in enumerate(factors))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the minimum of each hash function, packed as four bytes per value."""
        keys = shingles >> 32
        minima = np.full(len(self._factors), 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = self._factors * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashes += self._addends
            np.minimum(minima, hashes.min(axis=1), out=minima)
        return (minima >> 32).astype("<u4").tobytes()

    def is_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two :meth:`shingles` sets against the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return n_shared * self._whole >= (len(merged) - n_shared) * self._part

    def spanning_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over a tile's matching ``component`` values.

        A pair is verified exactly only if it is not yet connected, shares no band before the
        tile's ``band`` (the earlier band handles it), and has enough matching signature values.
        """
        components = tile["component"].to_numpy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u4")
        signatures = signatures.reshape(-1, self.bands, self.rows)
        shingle_sets = tile["shingles"]
        band = tile["band"][0].as_py()
        roots = components.copy()
        is_pending = np.array(tile["is_target"])

        def get_shingles(row: int) -> np.ndarray:
            return np.frombuffer(shingle_sets[row].as_buffer(), np.uint64)

        for probe in np.flatnonzero(tile["is_probe"]):
            is_pending[probe] = False
            targets = np.flatnonzero(is_pending & (roots != roots[probe]))
            hash_matches = signatures[targets] == signatures[probe]
            is_candidate = (
                np.count_nonzero(hash_matches, axis=(1, 2)) >= self._least_agreement
            )
            shares_earlier_band = (
                hash_matches[is_candidate, :band].all(axis=2).any(axis=1)
            )
            for target in targets[is_candidate][~shares_earlier_band]:
                is_disconnected = roots[target] != roots[probe]
                if is_disconnected and self.is_linked(
                    get_shingles(probe), get_shingles(target)
                ):
                    roots[roots == roots[target]] = roots[probe]
                    yield components[probe], components[target]
