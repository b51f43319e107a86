import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows
from zaranda.llm import line_dedup
from zaranda.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from zaranda.llm.set_join import JaccardFilters
from zaranda.sources import workspace


def deduplicate_lines_brute_force(rows, threshold):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines, removed_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            words = set(split_words(line))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_line_numbers.append(line_number)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (doc_id, text and "\n".join(retained_lines), removed_line_numbers)
        )
    return result


def make_overlapping_corpus():
    rng, lines = random.Random(5), []
    for size in (1, 4, 5, 9, 10, 16, 33, 64, 70, 130, 400):
        base_words = [f"{word}{i}" for i, word in enumerate(generate_words(rng, size))]
        for _ in range(300 if size == 10 else 25):
            words = apply_random_edits(rng, base_words, rng.randint(0, size // 8 + 1))
            lines.append(" ".join(words[rng.randint(0, size // 5) :]))
    lines += [" ".join(generate_words(rng, rng.randint(1, 8), 12)) for _ in range(300)]
    lines += ["", " ", "\t", "a\tb\r", " b  a a ", "A b"] * 2
    long_line_words = [f"w{i}" for i in range(20_000)]
    lines += [
        " ".join(long_line_words),
        " ".join(apply_random_edits(rng, long_line_words, 100)),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return [*enumerate(texts, -20), (1000, None), (1001, "")]


@pytest.mark.parametrize(
    "threshold, counters, common_level, hot_level",
    [("0.8", 4096, 16, 40), ("0.5", 64, 16, 20), ("0.8", 4096, 9, 12)],
)
def test_deduplicate_lines_matches_brute_force(
    spark, monkeypatch, threshold, counters, common_level, hot_level
):
    monkeypatch.setattr(line_dedup, "_COMMON_LEVEL", common_level)
    monkeypatch.setattr(line_dedup, "_HOT_LEVEL", hot_level)
    rows = make_overlapping_corpus()

    result_df = deduplicate_lines(
        make_documents_df(spark, rows), float(threshold), counters
    )

    expected = deduplicate_lines_brute_force(rows, Fraction(threshold))
    assert (
        collect_sorted_rows(result_df, "document.doc_id", "text", "removed_lines")
        == expected
    )


def test_preserves_schema_and_drops_emptied_documents_without_python_udfs(
    spark, monkeypatch, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plans, original_write = [], workspace._write_new

    def write_spy(session, df, path):
        plans.append(get_physical_plan(df))
        return original_write(session, df, path)

    monkeypatch.setattr(workspace, "_write_new", write_spy)
    rows = [
        (None, "first of all", 12),
        (1, "a b c d e\nfirst of all", 22),
        (1, "a b c d e\nfirst of all", 22),
        (2, "d c b a\n", 8),
        (3, "a b c\nown words\nwords own", 25),
        (4, None, None),
        (5, "", 0),
    ]
    docs_df = make_documents_df(spark, rows, ", n_chars long")

    result_df = drop_repeated_lines(docs_df)

    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (None, "first of all", 12),
        (1, "a b c d e", 9),
        (1, "a b c d e", 9),
        (3, "a b c\nown words", 15),
        (4, None, None),
        (5, "", 0),
    ]
    assert not re.search("Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    assert any("LeftSemi" in plan and "ReusedExchange" in plan for plan in plans)
    # Frequency levels must be looked up in the subquery result, not projected into every row.
    assert not any(re.search(r"Subquery.* AS levels", plan) for plan in plans)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, []), counters=16).collect() == []


@pytest.mark.parametrize("counters", [1, 256])
def test_words_and_lines_are_exploded_and_counted_in_same_codegen_stage(
    spark, settings, counters
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(3)
    lines = [" ".join(generate_words(rng, 9)) for _ in range(20)] + ["a b a"] * 7
    docs_df = make_documents_df(spark, [(1, "\n".join(lines)), (2, None)])

    levels_df = line_dedup._compute_frequency_levels(docs_df, counters)

    items = [(0, word) for line in lines for word in line.split()]
    items += [(counters, line) for line in lines]
    hashed = spark.createDataFrame(items, "start int, item string")
    hashed = hashed.select("start", F.xxhash64("item")).collect()
    counts = Counter(offset + hash_value % counters for offset, hash_value in hashed)
    expected = [
        math.floor(2 * math.log2(counts[bucket] + 1)) for bucket in range(2 * counters)
    ]
    assert levels_df.first().levels == expected
    plan = get_physical_plan(levels_df)
    (codegen_stage,) = re.findall(r"\*\(\d+\)(?= HashAggregate.*partial_count)", plan)
    assert f"{codegen_stage} Generate posexplode" in plan


def test_removing_any_token_flips_exactly_one_parity_bit(spark):
    all_tokens = list(range(-50, 80))
    token_sets = [
        all_tokens,
        *(all_tokens[:i] + all_tokens[i + 1 :] for i in range(len(all_tokens))),
    ]
    sets_df = spark.createDataFrame(
        [(tokens,) for tokens in token_sets], "tokens array<long>"
    )

    baseline, *variants = sets_df.withColumns(
        JaccardFilters(0.8).summary(F.col("tokens"))
    ).collect()

    def count_flipped_bits(column):
        return {
            ((baseline[column] ^ variant[column]) % 2**64).bit_count()
            for variant in variants
        }

    assert (count_flipped_bits("parity"), count_flipped_bits("half_parity")) == (
        {1},
        {0, 1},
    )


def make_nested_set_postings(spark, filters, sizes):
    """Build postings where smaller sets are suffixes of larger ones (prefix filter worst case)."""
    token_sets = [
        (size, [100 * token for token in range(500 - size, 500)]) for size in sizes
    ]
    sets_df = spark.createDataFrame(token_sets, "node int, tokens array<long>")
    summaries_df = sets_df.withColumns(filters.summary(F.col("tokens")))
    return filters.postings(workspace.materialize(summaries_df), 0, "node")


def test_trailing_prefix_tokens_skip_unmatchable_size_buckets(spark):
    postings_df = make_nested_set_postings(spark, JaccardFilters(0.8), [33])

    buckets_per_token = Counter(
        token for (token,) in collect_sorted_rows(postings_df, "token")
    )

    assert list(buckets_per_token.values()) == [2, 2, 2, 2, 2, 1, 1]
    assert not any(field.nullable for field in postings_df.drop("node", "token").schema)


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_nested_set_candidates_equal_pairs_meeting_jaccard_threshold(spark, threshold):
    filters = JaccardFilters(float(threshold))
    sizes = range(1, 171)
    postings_df = make_nested_set_postings(spark, filters, sizes)

    candidates_df = postings_df.alias("a").join(
        postings_df.alias("b"), filters.may_match("a", "b")
    )

    candidate_pairs = {
        tuple(pair)
        for pair in candidates_df.select("a.node", "b.node").distinct().collect()
    }
    min_similarity = Fraction(threshold)
    assert candidate_pairs == {
        (a, b) for a in sizes for b in sizes if min(a, b) >= min_similarity * max(a, b)
    }


def test_fetch_word_sets_deduplicates_rows_without_shuffling_words(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    texts_df = spark.createDataFrame([(7, "a\nb c b")] * 2, "key long, text string")
    requested_lines_df = spark.createDataFrame(
        [(3, (7, 1))], "node long, line struct<key: long, number: int>"
    )

    word_sets_df = line_dedup._fetch_word_sets(requested_lines_df, texts_df)

    assert [(node, len(words)) for node, words in word_sets_df.collect()] == [(3, 2)]
    assert not re.search(
        r"hashpartitioning\([^)]*words", get_physical_plan(word_sets_df)
    )
