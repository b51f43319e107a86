import base64
import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_words
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.markov import fit_randomness_model, generate_labelled_samples
from zaranda.llm.queries import secret_spans
from zaranda.llm.secret_scan import find_secrets, scan_documents

# All keys and passwords below are fake test values.
HEX = "0f3a9c" * 4
ACCESS = "AKIA" + "Q7X2" * 4
LOOSE = "q8Zr1VxT0bKw7NfY3mJd5HcP"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    docs_df = make_documents_df(
        spark, [(n, " ".join(generate_words(rng, 80))) for n in range(100)]
    )
    return fit_randomness_model(generate_labelled_samples(docs_df))


@pytest.mark.parametrize(
    "text, spans",
    [
        ('😀 API_Key": "hunter2"', [("assign", 2, 20)]),
        ("token=short paſſword=longenough", []),
        ("secret=token:longenough", []),
        (f"token = {HEX}", [("assign", 0, 32), ("hex", 8, 32)]),
        (f"{ACCESS} AKIAAAAAAAAAAAAAAAA", [("access", 0, 20)]),
        (f"use {LOOSE} or passwd:{LOOSE}", [("random", 4, 28), ("assign", 32, 63)]),
        ("getUserAccountSettingsManager 123456789012345678901", []),
    ],
)
def test_find_secrets_returns_expected_spans(model, text, spans):
    assert find_secrets(text, model) == spans


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(17)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [encode(rng.randbytes(30)).decode() for encode in encoders * 100]
    namespaces = [
        np,
        np.testing,
        np.random.Generator,
        pytest,
        pytest.Config,
        hashlib,
        base64,
        random,
    ]
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]

    assert np.mean([model.log_likelihood_ratio(key) >= 10 for key in keys]) > 0.98
    assert len(identifiers) > 30
    assert (
        np.mean([model.log_likelihood_ratio(name) >= 10 for name in identifiers]) < 0.02
    )


def test_model_learns_from_provided_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaa bbbb", False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    samples_df = make_df(spark, rows, "sample string, is_random boolean")
    fitted_model = fit_randomness_model(samples_df)

    assert (
        fitted_model.log_likelihood_ratio("ababab")
        > 0
        > fitted_model.log_likelihood_ratio("aaabbb")
    )
    assert (
        fit_randomness_model(samples_df.filter("is_random")).log_likelihood_ratio(
            "abab"
        )
        == 0
    )


def test_scans_every_row_without_truncation(spark, model):
    rows = [(None, None), (1, ""), (2, HEX), (2, HEX), (3, "word " * 200_000 + HEX)]
    assert collect_sorted_rows(
        scan_documents(make_documents_df(spark, rows), model)
    ) == [
        (None, []),
        (1, []),
        (2, [("hex", 0, 24)]),
        (2, [("hex", 0, 24)]),
        (3, [("hex", 1_000_000, 1_000_024)]),
    ]


def test_report_counts_and_hashes_only_known_patterns(spark, folder):
    rows = [
        (1, f"{LOOSE} token={HEX}"),
        *((n, f"plain text {n}") for n in range(2, 30)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{folder}/some/documents.parquet")
    make_documents_df(spark, []).write.parquet(f"{folder}/none/documents.parquet")

    pattern_spans = "assign:25:55,hex:31:55"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    actual = collect_sorted_rows(secret_spans(spark, f"{folder}/some"))
    assert actual[0] == (1, 1, 0, 1, digest, f"random:0:24,{pattern_spans}")
    assert actual[1] == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    assert secret_spans(spark, f"{folder}/none").collect() == []
