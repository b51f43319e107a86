"""Remove near-duplicate lines using an exact set-similarity join.

The pipeline uses only built-in DataFrame functions:

1. Count token frequencies across the corpus.
2. Keep the first of each group of exact duplicates and sort its distinct tokens, rarest first.
3. Semi join on prefix tokens, using the filters in :mod:`zaranda.llm.set_join`, to prune the vast
   majority of lines, which cannot match anything.
4. Compare the remaining candidates with earlier lines in progressively larger parts of their
   buckets, verifying on the full word sets. Stopping at a line's first match avoids generating all
   pairs of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions.values import all_of
from zaranda.llm.set_join import JaccardFilters
from zaranda.llm.text import WORD_PATTERN, let
from zaranda.operators.frames import union_all
from zaranda.session import session_settings
from zaranda.sources.workspace import Materializer, materialize, scratch_tables

_OTHER_WHITESPACE = "\t\v\f\r"
# A token is packed into a long: its frequency level (two levels per doubling) above 40 hash bits.
_HASH_BITS = 40
# At or above this level (256 occurrences), a token's lines are also bucketed by size.
_COMMON_LEVEL = 16
# At or above this level a token may have a million occurrences, too many to shuffle to one task.
_HOT_LEVEL = 40
_COPIES_PER_SALT_BUCKET = 2048
# Packing several counters into each aggregation row saves memory and shuffles fewer rows.
_COUNTERS_PER_ROW = 8
# Approximate lines probed per bucket in the first round, and the growth factor between rounds.
_FIRST_PARTNERS, _GROWTH = 4, 64

_COUNTING_CONF = {
    # Each task shuffles nearly every counter regardless of input size, so use larger partitions.
    "spark.sql.files.maxPartitionBytes": "256m",
    # By default the aggregation's fast hash map holds only 65,536 rows of counters.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
}
# Scratch tables are mostly hashes, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 1 << 19
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. An
    earlier line counts as a match even if it is itself removed. Words are compared exactly, by
    64-bit hash, and lines without words are kept. ``counters`` is the number of hashed frequency
    counters and must be a power of two. More counters order a large vocabulary more accurately,
    which affects performance but never the result.

    Returns one row per input row with ``document`` (the full input row), ``removed_lines``
    (zero-based) and the remaining ``text``, which stays null for null input. Rows with the same id
    and text are treated as one document and get the same result; other rows that share an id are
    ordered by a hash of the text.
    """
    spark = docs.sparkSession
    filters = JaccardFilters(threshold)
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    texts = docs.select(doc_key, "text")
    with scratch_tables(spark) as store, session_settings(
        spark, _NO_DICTIONARY_OPTIONS
    ):
        with session_settings(spark, _COUNTING_CONF):
            levels = store(_compute_frequency_levels(texts, counters))
        lines = store(
            _summarise_lines(
                _extract_lines(texts, levels, counters), levels, counters, filters
            )
        )
        first_occurrences = lines.filter(~F.col("is_copy"))
        exact_duplicates = lines.filter("is_copy").select("line")
        candidates = store(_find_candidate_postings(first_occurrences, filters))
        removed = union_all(
            [
                exact_duplicates,
                *_find_duplicate_lines(candidates, texts, filters, store),
            ]
        )
        line_numbers = F.sort_array(F.collect_set("number")).alias("removed_lines")
        removed = materialize(removed.select("line.*").groupBy("key").agg(line_numbers))

    text = F.col("document.text")
    removed_lines = F.col("removed_lines")
    keyed_docs = docs.select(doc_key, F.struct("*").alias("document"))
    return keyed_docs.join(removed.hint("shuffle_hash"), "key", "left").select(
        "document",
        F.coalesce(removed_lines, F.array().cast("array<int>")).alias("removed_lines"),
        F.when(removed_lines.isNull(), text)
        .otherwise(_remove_lines(text, removed_lines))
        .alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Apply :func:`deduplicate_lines`, preserving all columns and updating ``n_chars`` if present.

    A document is dropped if deduplication removes all of its words.
    """
    deduplicated = deduplicate_lines(docs, threshold)
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return (
        deduplicated.filter(should_keep)
        .select(document.alias("document"))
        .select("document.*")
    )


def _compute_frequency_levels(texts: DataFrame, counters: int) -> DataFrame:
    """Return one row with the frequency ``levels`` of the word counters, then the line counters.

    The array (one byte per counter) reaches every task as a scalar subquery, so tokens can be
    sorted locally without the shuffles needed to join them to their counts and regroup them.
    """
    width = min(_COUNTERS_PER_ROW, counters)
    counter = F.col("counter")
    row_id = F.shiftright(counter, width.bit_length() - 1).alias("id")
    counts = (
        F.count_if(counter.bitwiseAND(width - 1) == offset) for offset in range(width)
    )
    levels = F.array(*(F.floor(2 * F.log2(count + 1)).cast("byte") for count in counts))
    sparse_rows = (
        _explode_counter_indices(texts, counters)
        .groupBy(row_id)
        .agg(levels.alias("levels"))
    )
    dense_rows = texts.sparkSession.range(2 * counters // width).join(
        sparse_rows, "id", "left"
    )
    filled_levels = F.coalesce(
        "levels", F.array_repeat(F.lit(0).cast("byte"), width)
    ).alias("levels")
    sorted_rows = F.sort_array(F.collect_list(F.struct("id", filled_levels)))
    return dense_rows.agg(F.flatten(sorted_rows["levels"]).alias("levels"))


def _explode_counter_indices(texts: DataFrame, counters: int) -> DataFrame:
    """Return one row with a ``counter`` index for every word and every line."""
    lines = texts.select(F.explode(_split_normalized_lines()).alias("content"))
    # Prepend an empty word as a placeholder for the whole line.
    words = F.split(F.concat(F.lit(" "), "content"), " ")
    exploded = lines.select("content", F.posexplode(words).alias("place", "word"))
    word_counter, line_counter = (
        _counter_index(F.xxhash64(name), counters) for name in ("word", "content")
    )
    counter = F.when(F.col("place") == 0, counters + line_counter).otherwise(
        word_counter
    )
    return exploded.select(counter.alias("counter"))


def _extract_lines(texts: DataFrame, levels: DataFrame, counters: int) -> DataFrame:
    """Return each non-blank ``line``; exact duplicates are flagged ``is_copy`` with empty content.

    Frequent lines are salted to avoid skew. The similarity join then deduplicates the first
    occurrences across salt buckets.
    """
    content = F.col("content")
    lines = texts.select(
        "key", F.posexplode(_split_normalized_lines()).alias("number", "content")
    )
    lines = lines.filter(F.ltrim(content) != "").withColumn(
        "line", F.struct("key", "number")
    )
    level = levels.scalar()[counters + _counter_index(F.xxhash64(content), counters)]
    num_salt_buckets = F.ceil(_level_to_count(level) / _COPIES_PER_SALT_BUCKET)
    salted_key = F.xxhash64(content, F.pmod(F.xxhash64("line"), num_salt_buckets))
    salted = lines.select("line", content, salted_key.alias("lot")).repartition("lot")
    is_duplicate = F.rank().over(Window.partitionBy("lot", content).orderBy("line")) > 1
    flagged = salted.select("line", content, is_duplicate.alias("is_copy"))
    return flagged.withColumn(
        "content", F.when(F.col("is_copy"), "").otherwise(content)
    )


def _summarise_lines(
    lines: DataFrame, levels: DataFrame, counters: int, filters: JaccardFilters
) -> DataFrame:
    """Replace each line's content with the filters' summary columns and a compact id, ``node``."""

    def encode_token(word_hash: Column) -> Column:
        level = F.shiftleft(
            F.col("levels")[_counter_index(word_hash, counters)].cast("long"),
            _HASH_BITS,
        )
        # Non-nullable elements let Spark sort the array without boxing.
        return F.coalesce(
            level.bitwiseOR(F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)), F.lit(0)
        )

    tokens = F.sort_array(F.transform(_word_set("content"), encode_token))
    return (
        lines.withColumn("levels", levels.scalar())
        .select("line", "is_copy", tokens.alias("tokens"))
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                **filters.summary(F.col("tokens")),
            }
        )
        .withColumn("commonest", F.array_max("prefix"))
        .drop("tokens")
    )


def _find_candidate_postings(lines: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Return the postings that may have a match, with the round (``turn``) in which each is probed.

    ``last_turn`` is the bucket's final round. Postings of hot tokens bypass the semi join, and
    their bucket size is estimated from the frequency level.
    """
    token = F.col("token")
    min_common_token = _COMMON_LEVEL << _HASH_BITS
    min_hot_token = _HOT_LEVEL << _HASH_BITS
    postings = (
        filters.postings(lines, min_common_token, "node")
        .filter(token < min_hot_token)
        .drop("token")
    )
    join_condition = filters.may_match("a", "b") & (F.col("a.node") != F.col("b.node"))
    filtered_postings = (
        postings.alias("a")
        .join(postings.alias("b").hint("merge"), join_condition, "semi")
        .withColumn("crowd", F.count("*").over(Window.partitionBy("bucket")))
        .join(lines.select("node", "line").hint("shuffle_hash"), "node")
    )
    lines_with_hot_tokens = lines.filter(F.col("commonest") >= min_hot_token)
    hot_postings = (
        filters.postings(lines_with_hot_tokens, min_common_token, "node", "line")
        .filter(token >= min_hot_token)
        .withColumn("crowd", _level_to_count(F.shiftright(token, _HASH_BITS)))
        .drop("token")
    )

    def assign_round(quantile: Column | float) -> Column:
        scaled_rank = F.col("crowd") * quantile / _FIRST_PARTNERS
        return F.ceil(F.log(float(_GROWTH), F.greatest(scaled_rank, F.lit(1.0))))

    hash_fraction = F.pmod(F.xxhash64("line"), F.lit(1 << 40)) / (1 << 40)
    round_columns = {
        "turn": assign_round(hash_fraction),
        "last_turn": assign_round(1.0),
    }
    return (
        filtered_postings.unionByName(hot_postings)
        .withColumns(round_columns)
        .drop("crowd")
    )


def _find_duplicate_lines(
    candidates: DataFrame,
    texts: DataFrame,
    filters: JaccardFilters,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield, per round, the ``line`` of each candidate verified to match an earlier line."""
    word_sets = store(_fetch_word_sets(candidates, texts))
    join_condition = filters.may_match("a", "b") & (F.col("b.line") < F.col("a.line"))
    round_ids = sorted(
        row.turn for row in candidates.select("turn").distinct().collect()
    )
    pending = candidates.drop("turn")
    for round_id in round_ids:
        pairs = pending.alias("a").join(
            candidates.filter(F.col("turn") == round_id).alias("b"), join_condition
        )
        pairs = pairs.select(
            "a.node", "a.line", F.col("b.node").alias("partner")
        ).distinct()
        joined = pairs.join(word_sets, "node").alias("own")
        joined = joined.join(
            word_sets.alias("other"), F.col("partner") == F.col("other.node")
        )
        verified = joined.filter(
            filters.matches(F.col("own.words"), F.col("other.words"))
        )
        matched = store(verified.select("own.node", "line"))
        yield matched.select("line")
        if round_id != round_ids[-1]:
            pending = pending.filter(F.col("last_turn") > round_id)
            pending = store(pending.join(matched.hint("shuffle_hash"), "node", "anti"))


def _fetch_word_sets(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the full set of ``words`` for each candidate ``node`` from its source ``line``."""
    line_refs = F.collect_list(F.struct("node", "line.number")).alias("places")
    lines = candidates.select("node", "line").distinct()
    refs_by_document = lines.groupBy(F.col("line.key").alias("key")).agg(line_refs)

    def build_word_sets(doc_lines: Column) -> Column:
        def with_words(line_ref: Column) -> Column:
            words = _word_set(doc_lines[line_ref["number"]])
            return F.struct(line_ref["node"].alias("node"), words.alias("words"))

        return F.transform("places", with_words)

    joined = texts.join(refs_by_document.hint("shuffle_hash"), "key")
    # Keeping the join key lets distinct() reuse the join's partitioning and avoid a shuffle.
    return (
        joined.select("key", F.inline(let(_split_normalized_lines(), build_word_sets)))
        .distinct()
        .drop("key")
    )


def _split_normalized_lines() -> Column:
    """Split ``text`` into lines, converting whitespace to spaces so words split without a regex."""
    text = F.col("text")
    is_normalized = all_of(~text.contains(character) for character in _OTHER_WHITESPACE)
    normalized = F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    return F.split(F.when(is_normalized, text).otherwise(normalized), "\n")


def _word_set(normalized_line: Column | str) -> Column:
    """Return the distinct hashes of a line's words."""
    hashes = F.transform(F.split(normalized_line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _counter_index(hash_value: Column, counters: int) -> Column:
    return hash_value.bitwiseAND(counters - 1)


def _level_to_count(level: Column) -> Column:
    return F.pow(2.0, level / 2)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
