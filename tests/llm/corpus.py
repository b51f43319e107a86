"""Synthetic corpus generators and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    component copies count document group host id key kept levels line luck node outcome place score
    size sketch spans statistics target vector version weight words wrapper a.b
""".split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return add_conflicting_columns(
        make_df(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    syllables = "ba de fi go lu ma ne or pi ra so tu an el in".split()

    def build_word(word_id: int) -> str:
        return syllables[word_id % 15] + (
            build_word(word_id // 15) if word_id >= 15 else ""
        )

    return [build_word(int(vocab_size ** rng.random())) for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    result = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        result[index] = f"new{rng.randrange(10**6)}"
    return result


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(words: Sequence, width: int) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def compute_expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
