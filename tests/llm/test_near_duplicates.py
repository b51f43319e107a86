import random
from itertools import combinations

import numpy as np

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    shingle_set,
    compute_expected_components,
)
from tests.support import collect_sorted_rows
from zaranda.llm.minhash import MinHash
from zaranda.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from zaranda.llm.queries import near_duplicate_documents, read_table


def group_duplicates_brute_force(rows, shingle_size):
    shingles = {
        n: shingle_set((text or "").encode().lower().split(), shingle_size)
        for n, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = compute_expected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n, _ in rows
    )


def test_groups_match_brute_force_on_chains_dense_clusters_and_edge_cases(spark):
    rng = random.Random(2)
    texts = [generate_words(rng, 60)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    base = generate_words(rng, 80)
    long_text = generate_words(rng, 60_000)
    texts += [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(150)] + [
        base
    ] * 20
    texts += [long_text, apply_random_edits(rng, long_text, 500), long_text[:30_000]]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", " \t\n", "One", "oNE\n", "É", "é", "a\xa0b"]
    texts += ["a b c d e", "a b c d e f"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[:3]

    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(2), chunk_bytes=20_000
    )

    assert collect_sorted_rows(groups_df) == group_duplicates_brute_force(rows, 2)


def test_groups_match_brute_force_on_sample_corpus(spark, sample_archive):
    rows = collect_sorted_rows(
        read_table(spark, sample_archive, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, sample_archive)
    ) == group_duplicates_brute_force(rows, 2)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    words = generate_words(rng, 200)
    text, near_duplicate, distinct_text = (
        " ".join(apply_random_edits(rng, words, n_edits)) for n_edits in (0, 2, 12)
    )
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, distinct_text),
        (4, ""),
        (5, None),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(2)
    rng = random.Random(4)
    errors = []
    for _ in range(200):
        left = generate_words(rng, 300)
        right = apply_random_edits(rng, left, 15)
        a, b = shingle_set(left, 2), shingle_set(right, 2)
        left_signature, right_signature = (
            np.frombuffer(
                minhash.signature(minhash.shingles(" ".join(words).encode())), "<u4"
            )
            for words in (left, right)
        )
        errors.append(
            np.mean(left_signature == right_signature) - len(a & b) / len(a | b)
        )
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.04
