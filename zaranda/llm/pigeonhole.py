"""Geometric search for an exact cosine similarity join, based on the pigeonhole principle.

Unit vectors with a cosine similarity of at least t lie within a squared distance of 2 - 2t. If the
coordinates are split into blocks, each with a proportional share of that bound, at least one block
must stay within its share. A random rotation first spreads the distance evenly across blocks.
Rotated coordinates are quantised to integers so that block distances are exact and the first block
in which a pair becomes a candidate is unambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, product

import numpy as np
import pyarrow as pa

from zaranda.llm.components import local_components

_GRID_UNITS = 1 << 20
_PROBE_BATCH_SIZE = 128
_ROWS_PER_CELL = 1024


@dataclass(frozen=True)
class PigeonholeSearch:
    """Finds all pairs with cosine similarity >= ``threshold``, using blocks of ``block_dims``."""

    threshold: float = 0.93
    block_dims: int = 8
    seed: int = 0
    _rotations: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rotation(self, dims: int) -> np.ndarray:
        """Return the cached, seeded orthogonal matrix for vectors with ``dims`` dimensions."""
        if dims not in self._rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal((dims, dims))
            self._rotations[dims] = np.linalg.qr(gaussian)[0]
        return self._rotations[dims]

    @staticmethod
    def points(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise finite, non-zero vectors to integer grid coordinates."""
        scaled = _rescale_vectors(vectors)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.rint(unit_vectors @ rotation * _GRID_UNITS).astype(np.int32)

    def cells(
        self, points: np.ndarray, n_axes: int
    ) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Yield (block, home-cell flag, rows, cell ids) for a grid on ``n_axes`` axes per block.

        Cells are twice as wide as the block's search radius, so a point can reach one neighbouring
        cell per axis. It is replicated only to reachable cells ordered after its home cell, so a
        pair within range is compared in exactly one cell, the home cell of at least one of them.
        """
        dims = points.shape[1]
        for block in range(math.ceil(dims / self.block_dims)):
            columns, radius = self._block(block, dims)
            home, offsets = np.divmod(
                points[:, columns][:, :n_axes].astype(np.int64), 2 * radius
            )
            step = np.where(offsets >= radius, 1, -1)
            boundary_dist_sq = np.minimum(offsets, 2 * radius - offsets) ** 2
            strides = np.cumprod(np.full(home.shape[1], 1_000_003))
            for shift in map(np.int64, product((0, 1), repeat=home.shape[1])):
                is_forward = step[:, shift.argmax()] > 0 if shift.any() else True
                rows = np.flatnonzero(
                    is_forward & (boundary_dist_sq @ shift <= radius**2)
                )
                yield block, not shift.any(), rows, (
                    home[rows] + step[rows] * shift
                ) @ strides

    def links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        """Return each matched ``node``, its root in the tile and its matches' total ``copies``.

        Pairs within range in an earlier block are handled by that block, so each candidate pair
        is verified and counted exactly once.
        """
        vectors = np.asarray(tile["vector"].flatten(), float).reshape(len(tile), -1)
        points = self.points(vectors, self.rotation(vectors.shape[1]))
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        candidates = (
            self._candidates(points, *group) for group in self._meetings(tile, points)
        )
        for probes, targets, is_match in chain.from_iterable(candidates):
            is_match &= (
                _cosine_similarities(vectors[probes], vectors[targets])
                >= self.threshold
            )
            if not is_match.any():
                continue
            match_counts[probes] += is_match @ copies[targets]
            match_counts[targets] += copies[probes] @ is_match
            rows, columns = np.nonzero(is_match)
            roots = local_components(
                len(tile), roots[probes[rows]], roots[targets[columns]]
            )[roots]
        mask = match_counts > 0
        return zip(
            nodes[mask].tolist(),
            nodes[roots[mask]].tolist(),
            match_counts[mask].tolist(),
        )

    def _meetings(
        self, tile: pa.RecordBatch, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (block, probes, targets) to compare in each cell, sorted by the block's last axis.

        The grid gains one axis each time the row count doubles, since each axis halves the cell
        size but adds replication. The number of axes does not affect the result.
        """
        is_probe = np.array(tile["is_probe"])
        is_target = np.array(tile["is_target"])
        is_self_join = np.array_equal(is_probe, is_target)
        n_axes = max(math.ceil(math.log2(len(tile) / _ROWS_PER_CELL)), 0)
        for block, entries in groupby(
            self.cells(points, n_axes), lambda entry: entry[0]
        ):
            assignments = (np.broadcast_arrays(*entry[1:]) for entry in entries)
            is_home_cell, rows, cell_ids = map(np.concatenate, zip(*assignments))
            columns, _ = self._block(block, points.shape[1])
            order = np.lexsort((points[rows, columns.stop - 1], cell_ids))
            for cell in np.split(order, np.flatnonzero(np.diff(cell_ids[order])) + 1):
                members, home = rows[cell], is_home_cell[cell]
                probe = is_probe[members]
                target = is_target[members]
                yield block, members[probe & home], members[
                    home if is_self_join else target
                ]
                yield block, members[probe & ~home], members[target & home]

    def _candidates(
        self,
        points: np.ndarray,
        block: int,
        all_probes: np.ndarray,
        all_targets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sweep the block's last axis, yielding (probe batch, nearby targets, candidate mask)."""
        columns, radius = self._block(block, points.shape[1])
        coords = points[:, columns.stop - 1]
        is_self_join = np.array_equal(all_probes, all_targets)
        target_coords = coords[all_targets]
        for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
            probes = all_probes[start : start + _PROBE_BATCH_SIZE]
            low, high = target_coords.searchsorted(
                coords[probes[[0, -1]]] + [-radius, radius + 1]
            )
            targets = all_targets[start if is_self_join else low : high]
            mask = self._in_range(points, probes, targets, block)
            mask = np.triu(mask, 1) if is_self_join else mask
            if not mask.any():
                continue
            row_mask = mask.any(axis=1)
            col_mask = mask.any(axis=0)
            probes = probes[row_mask]
            targets = targets[col_mask]
            mask = mask[row_mask][:, col_mask]
            for earlier_block in range(block):
                mask &= ~self._in_range(points, probes, targets, earlier_block)
            yield probes, targets, mask

    def _block(self, block: int, dims: int) -> tuple[slice, int]:
        """Return a block's column slice and search radius in grid units, padded for rounding."""
        start = block * self.block_dims
        width = min(self.block_dims, dims - start)
        radius = math.sqrt((2 - 2 * self.threshold) * width / dims) * _GRID_UNITS
        return slice(start, start + width), math.ceil(radius + math.sqrt(width)) + 1

    def _in_range(
        self, points: np.ndarray, probes: np.ndarray, targets: np.ndarray, block: int
    ) -> np.ndarray:
        columns, radius = self._block(block, points.shape[1])
        left, right = (
            points[rows, columns].astype(float) for rows in (probes, targets)
        )
        distances = left @ (-2 * right.T)
        distances += np.square(right).sum(axis=1)
        return distances <= radius**2 - np.square(left).sum(axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, so that their squares cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    squared_norm_products = np.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return left @ right.T / np.sqrt(squared_norm_products)
