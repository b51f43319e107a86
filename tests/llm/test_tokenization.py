import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_words,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.byte_bpe import ByteBpe
from zaranda.llm.queries import bpe_round_trip, read_table
from zaranda.llm.tokenization import (
    decode_documents,
    encode_documents,
    build_word_table,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def make_edge_case_texts():
    rng = random.Random(6)
    parts = [*"aZé中٣²😀'!\0 \t\n\r\x0b\x1c\x85\xa0᠎ ​́﻿", "  ", "'s", "'ll"]
    parts += ["'S", "12", "the", "<|endoftext|>", "<|endoftext"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500)]
    return [
        *texts,
        None,
        "",
        " ",
        "a" * 50_000,
        " " * 20_000,
        " ".join(generate_words(rng, 40_000)),
    ]


@pytest.mark.parametrize("max_broadcast_words", [0, 200, 1 << 19])
def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library, max_broadcast_words
):
    rows = list(enumerate(make_edge_case_texts()))
    rows += [
        rows[0],
        rows[0],
        (1, "another text under a used id"),
        (None, "no id"),
        (None, "none"),
    ]

    encoded_df = encode_documents(
        make_documents_df(spark, rows), vocabulary, max_broadcast_words
    )
    actual = decode_documents(encoded_df, vocabulary).collect()

    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_reference_tokenizer_without_shuffle(
    spark, vocabulary, library, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(7)
    candidate_ids = [*range(300), 50256, 60000]
    sequences = [
        rng.choices(candidate_ids, k=rng.randint(0, 20)) for _ in range(200)
    ] + [None, [64, None]]
    encoded_df = add_conflicting_columns(
        make_df(spark, enumerate(sequences), "doc_id long, token_ids array<int>")
    )

    decoded_df = decode_documents(encoded_df, vocabulary)

    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None]
        for ids in sequences
    ]
    expected = library.decode_batch(non_null_ids, skip_special_tokens=False)
    assert collect_sorted_rows(decoded_df) == [
        (n, ids or [], expected[n]) for n, ids in enumerate(sequences)
    ]
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


def test_batch_encoding_matches_per_word_encoding(vocabulary):
    rng = random.Random(8)
    words = ["", "<|endoftext|>", "\0\0", *generate_words(rng, 2000)]
    words += [char * length for char in "a =é" for length in range(1, 70)]
    words += [
        "".join(rng.choices("thein 中", k=rng.randint(1, 70))) for _ in range(1000)
    ]
    assert vocabulary.encode_words(words) == list(map(vocabulary.encode_word, words))
    assert vocabulary.encode_words([]) == []


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = build_word_table(
        make_documents_df(spark, [(1, "to be or to be"), (2, "to be")]), vocabulary
    )
    assert collect_sorted_rows(words_df, "word", "count") == [
        (" be", 3),
        (" or", 1),
        (" to", 1),
        ("to", 2),
    ]


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, sample_archive, library
):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_archive, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, sample_archive)) == expected


def test_digests_for_null_empty_and_single_token_texts(spark, folder):
    make_documents_df(spark, [(1, None), (2, ""), (3, "a")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    empty_digest, id_digest, text_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"64", b"a")
    )
    expected = [
        (1, 0, empty_digest, empty_digest),
        (2, 0, empty_digest, empty_digest),
        (3, 1, id_digest, text_digest),
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, folder)) == expected


def test_empty_input_returns_no_tokens(spark, vocabulary):
    encoded_df = encode_documents(make_documents_df(spark, []), vocabulary)
    assert decode_documents(encoded_df, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load("word_bpe_49k.json")
