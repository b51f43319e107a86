"""Language-agnostic document statistics for text quality filtering."""

from __future__ import annotations

import unicodedata
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from zaranda.llm.text import null_to_empty

STATISTIC_NAMES = (
    "brevity",
    "letters",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "word_density",
    "short_words",
    "commonest_word",
    "stutter",
    "repeated_trigrams",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
_SENTENCE_PUNCTUATION = ".,;:?'\"()-。、，"


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _STOP if character in _SENTENCE_PUNCTUATION else _SYMBOL


# Code points beyond the table are clipped to its last entry, so they count as symbols.
_CHARACTER_CLASS_TABLE = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)


def text_statistics(text: str) -> np.ndarray:
    """Compute the ratios in ``STATISTIC_NAMES``, arcsine-sqrt transformed to stabilise variance."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_counts = np.bincount(
        _CHARACTER_CLASS_TABLE.take(code_points, mode="clip"), minlength=6
    ).tolist()
    n_letters = char_counts[_LOWER] + char_counts[_UPPER]
    n_visible = len(text) - char_counts[_SPACE]
    words = text.split()
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    counts, totals = zip(
        (1, len(words)),
        (n_letters, n_visible),
        (char_counts[_UPPER], n_letters),
        (char_counts[_DIGIT], n_visible),
        (char_counts[_STOP], n_visible),
        (char_counts[_SYMBOL], n_visible),
        (len(words), n_visible),
        (
            sum(count for word, count in word_counts.items() if len(word) <= 3),
            len(words),
        ),
        (max(word_counts.values(), default=0), len(words)),
        (sum(map(eq, words, words[1:])), len(words)),
        (n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams),
    )
    return np.arcsin(np.sqrt(np.divide(counts, np.maximum(totals, 1))))


def document_statistics(text: Column | str) -> Column:
    """Compute :func:`text_statistics` as an array column, treating null text as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_statistics(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return statistics(null_to_empty(text))
