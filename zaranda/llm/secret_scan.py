"""Detect credentials in text using known patterns and a randomness model."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.llm.markov import TOKEN_CHARACTERS, RandomnessModel
from zaranda.llm.text import null_to_empty

RANDOM_KIND = "random"

# Known secret formats: (regex, capture group holding the secret, minimum length of that group).
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(
    text: str, model: RandomnessModel, min_length: int = 20, min_score: float = 10.0
) -> list[Span]:
    """Return (kind, start, end) for each secret, ordered by start and then kind.

    Offsets are in code points, with an exclusive end. Every known-pattern match is reported. Any
    other run of at least ``min_length`` token characters is reported as ``random`` if it contains
    a letter, its log-likelihood ratio reaches ``min_score``, and no single pattern match covers it.
    """
    pattern_spans = sorted(_find_pattern_spans(text), key=lambda span: span[1])
    running_max_ends = list(accumulate((end for _, _, end in pattern_spans), max))
    random_spans = []
    for match in re.finditer(f"[{TOKEN_CHARACTERS}]{{{min_length},}}", text):
        index = bisect_left(running_max_ends, match.end())
        is_covered = (
            index < len(pattern_spans) and pattern_spans[index][1] <= match.start()
        )
        if not is_covered and re.search("[A-Za-z]", match[0]):
            if model.log_likelihood_ratio(match[0]) >= min_score:
                random_spans.append((RANDOM_KIND, *match.span()))
    return sorted(pattern_spans + random_spans, key=lambda span: span[1])


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield (kind, *match.span())


def scan_documents(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_score: float = 10.0,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`find_secrets` per row, without a shuffle.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_secrets(text.as_py(), model, min_length, min_score) for text in texts
        ]
        return pa.array(spans, _SPANS_TYPE)

    return docs.select("doc_id", scan_batch(null_to_empty("text")).alias("spans"))
