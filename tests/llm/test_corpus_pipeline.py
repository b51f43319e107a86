import random

import corpus_pipeline
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_words
from tests.support import make_df, collect_sorted_rows

EXTRA_COLUMNS_SCHEMA = ", lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, labels):
    docs = [(doc_id, text, None, source, None) for doc_id, text, source in rows]
    make_documents_df(spark, docs, EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


def test_pipeline_applies_all_stages(spark, folder):
    rng = random.Random(19)
    clean_docs = {doc_id: generate_words(rng, 200) for doc_id in range(60)}
    footer = "all rights are reserved by the author"
    rows = [
        (n, " ".join(words), "a" if n < 30 else None) for n, words in clean_docs.items()
    ]
    rows[:2] = [(n, f"{text}\n{footer}", source) for n, text, source in rows[:2]]
    # Deliberately uppercased to give the classifier low-quality examples.
    low_quality_rows = [
        (n, "!! ".join(generate_words(rng, 200)).upper(), "a") for n in range(100, 120)
    ]
    # This near-duplicate gets different line breaks so that line deduplication misses it.
    edited_words = apply_random_edits(rng, clean_docs[5], 1)
    duplicate_rows = [
        (200, rows[4][1], "a"),
        (201, f"{' '.join(edited_words[:100])}\n{' '.join(edited_words[100:])}", "a"),
    ]
    edge_case_rows = [rows[6], (300, None, "a"), (301, "", None), (None, None, None)]
    labels = [(row[0], 1) for row in rows] + [(row[0], 0) for row in low_quality_rows]
    write_corpus(
        spark, folder, rows + low_quality_rows + duplicate_rows + edge_case_rows, labels
    )

    result = collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "text", "n_tokens"
    )

    texts = {doc_id: text for doc_id, text, _ in result}
    assert set(range(30)) < texts.keys() < clean_docs.keys()
    assert texts[0].endswith(footer) and texts[1] == " ".join(clean_docs[1])
    assert sum(doc_id < 30 for doc_id, _, _ in result) == round(60 * 5 / 7)
    assert all(n_tokens >= 200 for _, _, n_tokens in result)


def test_pipeline_preserves_long_document_without_labels(spark, folder):
    text = "\n".join(f"line{i} ends{i}" for i in range(30_000))
    write_corpus(spark, folder, [(1, text, None), (2, text, "a"), (3, None, "a")], [])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "text"
    ) == [(1, text)]


def test_pipeline_handles_empty_corpus(spark, folder):
    write_corpus(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
