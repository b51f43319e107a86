"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.llm.text import null_to_empty

_START_STATE = "^"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    _START_STATE,
)
_STATES = "".join(_CHARACTER_CLASSES)
_BYTE_TO_STATE = np.array([_STATES.find(chr(byte)) for byte in range(256)])
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# Common alphabets for secret keys: hexadecimal, base 32, 36, 62 and 64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in program identifiers but may be missing from a corpus of prose.
_CODE_WORDS = """
    abstract access account application array backup buffer build cache check class client column
    config connection context count create data default delete display document element error event
    exception factory field file format function get group handler helper image index input item
    java json key length library list load manager max message method model module name network
    number object options output package path policy project provider public query read request
    response result schema service session set size source string system table test time type
    update user utils value version view window work write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Stores log P(random) - log P(ordinary) for each character transition."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio, in nats, that a ``TOKEN_CHARACTERS`` string is random."""
        states = _BYTE_TO_STATE[
            np.frombuffer((_START_STATE + token).encode(), np.uint8)
        ]
        return float(self.log_ratios[states[:-1], states[1:]].sum())


def fit_randomness_model(samples: DataFrame, backoff: float = 0.2) -> RandomnessModel:
    """Fit one first-order Markov chain per boolean ``is_random`` label on all ``sample`` values.

    Rows with nulls and characters outside ``TOKEN_CHARACTERS`` are ignored. ``backoff`` is the
    weight of character-class transitions (lowercase, uppercase, digit, symbol), which keeps unseen
    words from scoring as random. If either label has no samples, all log ratios are 0.
    """
    cleaned = F.regexp_replace("sample", f"[^{TOKEN_CHARACTERS}]", "")
    bigrams = F.regexp_extract_all(
        F.concat(F.lit(_START_STATE), cleaned), F.lit("(?=(..))"), 1
    )
    labelled = samples.filter(F.col("is_random").isNotNull())
    transitions = labelled.select("is_random", F.explode(bigrams).alias("step"))
    counts = np.zeros((2, len(_STATES), len(_STATES)))
    for is_random, bigram, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), _STATES.index(bigram[0]), _STATES.index(bigram[1])] = (
            count
        )
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros_like(counts[0]))
    return RandomnessModel(
        np.log(
            _estimate_transition_matrix(counts[1], backoff)
            / _estimate_transition_matrix(counts[0], backoff)
        )
    )


def _estimate_transition_matrix(counts: np.ndarray, backoff: float) -> np.ndarray:
    """Estimate transition probabilities, smoothed with character-class transitions."""
    membership = np.array(
        [
            [state in char_class for char_class in _CHARACTER_CLASSES]
            for state in _STATES
        ],
        float,
    )
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    backoff_probs = (
        membership @ (class_transitions / membership.sum(axis=0)) @ membership.T
    )
    char_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - backoff) * char_probs + backoff * backoff_probs


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, per_document: int = 40, seed: int = 0
) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) for an unlabelled corpus.

    About ``max_documents`` distinct texts are sampled using ``seed``. Each yields ``per_document``
    identifiers built from its words in common naming styles, plus an equal number of random keys.
    """

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, text_hash in zip(batch["text"], batch["luck"]):
                rng = random.Random(text_hash.as_py())
                doc_words = (
                    re.findall(r"\b[A-Za-z]{2,19}\b", text.as_py()) or _CODE_WORDS
                )
                identifiers = [
                    _generate_identifier(doc_words, rng) for _ in range(per_document)
                ]
                keys = [_key(rng) for _ in range(per_document)]
                labels = [False] * per_document + [True] * per_document
                yield pa.record_batch(
                    {"sample": identifiers + keys, "is_random": labels}
                )

    text_hash = F.xxhash64(F.lit(seed), "text")
    sampled_docs = docs.filter(
        F.pmod(text_hash, F.lit(max(docs.count(), 1))) < max_documents
    )
    texts = sampled_docs.select(
        null_to_empty("text").alias("text"), text_hash.alias("luck")
    ).distinct()
    return texts.mapInArrow(generate_samples, "sample string, is_random boolean")


def _generate_identifier(doc_words: list[str], rng: random.Random) -> str:
    parts = rng.choices(rng.choice([doc_words, _CODE_WORDS]), k=rng.randint(2, 5))
    if rng.random() < 0.25:
        parts.insert(
            rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 8)))
        )
    convert_case = rng.choice([str.lower, str.upper, str.capitalize])
    return rng.choice(["", "", "_", "-", "/"]).join(map(convert_case, parts))


def _key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 48)))
