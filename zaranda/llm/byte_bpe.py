"""Byte-level BPE tokenizer: vocabulary loading, pre-tokenization and encoding."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from zaranda.llm.text import null_to_empty

# The byte-level BPE pre-tokenization pattern, with Unicode-aware whitespace matching.
_PRETOKENIZE_PATTERN = (
    r"(?U) ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MERGED = -1
# Vectorized merging is quadratic in a word's byte length, so longer words are encoded individually.
_MAX_MATRIX_WIDTH = 64


@dataclass(frozen=True)
class ByteBpe:
    """BPE tokenizer. ``pieces`` maps ids to bytes; ``merges`` maps id pairs to (rank, new id)."""

    pieces: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> ByteBpe:
        """Load a tokenizer JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

        Executors do not need the file. Its truncation and padding settings are ignored.
        """
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if not is_supported or config["normalizer"] or model.get("end_of_word_suffix"):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer.")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = {token_id: token.encode() for token, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in pieces:
                pieces[token_id] = token.translate(byte_decoder).encode("latin-1")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        return cls(
            pieces, [vocab[character] for character in alphabet], merges, special_ids
        )

    def split(self, text: Column | str) -> Column:
        """Losslessly pre-tokenize text into words, treating each special token as one word.

        Letter and number classification depends on the JVM's Unicode version.
        """

        def pretokenize(part: Column) -> Column:
            return F.regexp_extract_all(part, F.lit(_PRETOKENIZE_PATTERN), 0)

        def pretokenize_unless_special(part: Column) -> Column:
            return F.when(part.isin(*self.special_ids), F.array(part)).otherwise(
                pretokenize(part)
            )

        text = null_to_empty(text)
        if not self.special_ids:
            return pretokenize(text)
        special_pattern = "|".join(rf"\Q{token}\E" for token in self.special_ids)
        parts = F.split(text, f"(?={special_pattern})|(?<={special_pattern})")
        words_with_special = F.flatten(F.transform(parts, pretokenize_unless_special))
        return F.when(text.rlike(special_pattern), words_with_special).otherwise(
            pretokenize(text)
        )

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Encode a batch of words; the vectorized equivalent of :meth:`encode_word`.

        Words with the same symbol count form the rows of a matrix. Each step applies every row's
        lowest-rank merge, and merged rows are then processed with the words one symbol shorter.
        """
        word_bytes = np.array([word.encode() for word in words], object)
        byte_lengths = np.fromiter(map(len, word_bytes), int)
        encoded: list[list[int]] = [[] for _ in words]
        indices = np.empty(0, int)
        symbols = np.empty((0, _MAX_MATRIX_WIDTH), int)
        for width in range(_MAX_MATRIX_WIDTH, 0, -1):
            new_indices = np.flatnonzero(byte_lengths == width)
            raw = np.frombuffer(b"".join(word_bytes[new_indices]), np.uint8).reshape(
                -1, width
            )
            indices = np.concatenate([indices, new_indices])
            symbols = np.concatenate([symbols, np.take(self.byte_ids, raw)])
            has_merge, merged = self._merge_once(symbols)
            for index, ids in zip(
                indices[~has_merge].tolist(), symbols[~has_merge].tolist()
            ):
                encoded[index] = ids
            indices, symbols = indices[has_merge], merged
        return [
            ids if ids and word not in self.special_ids else self.encode_word(word)
            for word, ids in zip(words, encoded)
        ]

    def encode_word(self, word: str) -> list[int]:
        """Encode a word by applying merges in rank order, leftmost first, in O(n log n) time."""
        if word in self.special_ids:
            return [self.special_ids[word]]
        # Pad both ends with a sentinel that never merges, so every symbol has two neighbours.
        ids = [_MERGED, *map(self.byte_ids.__getitem__, word.encode()), _MERGED]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        get_merge = self.merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge((ids[pos], ids[next_pos[pos]])) is not merge:
                continue
            ids[pos], ids[next_pos[pos]] = merge[1], _MERGED
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for start in (prev_pos[pos], pos):
                if merge := get_merge((ids[start], ids[next_pos[start]])):
                    heapq.heappush(heap, (merge, start))
        return [token_id for token_id in ids if token_id != _MERGED]

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable rows, and those rows after their lowest-rank merge."""
        pairs, merged_ids = self._merges_by_rank
        adjacent_pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        ranks = pairs.get_indexer(adjacent_pairs.ravel()).reshape(adjacent_pairs.shape)
        has_merge = (ranks >= 0).any(axis=1)
        symbols = symbols[has_merge]
        ranks = ranks[has_merge]
        if not len(symbols):
            return has_merge, symbols[:, 1:]
        rows = np.arange(len(ranks))
        best = np.where(ranks < 0, len(pairs), ranks).argmin(axis=1)
        before_best = np.arange(ranks.shape[1]) < best[:, None]
        merged = np.where(before_best, symbols[:, :-1], symbols[:, 1:])
        merged[rows, best] = merged_ids[ranks[rows, best]]
        return has_merge, merged

    @cached_property
    def _merges_by_rank(self) -> tuple[pd.Index, np.ndarray]:
        """The mergeable id pairs, each packed into an int64, and their merged ids, by rank."""
        ranked_pairs = sorted(self.merges, key=self.merges.get)
        packed_pairs = pd.Index(
            [left << 32 | right for left, right in ranked_pairs], np.int64
        )
        return packed_pairs, np.array([self.merges[pair][1] for pair in ranked_pairs])


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]
