"""BPE encoding with a lookup table of distinct words, and decoding with one of token pieces.

Spark splits the texts and counts their words, and each distinct word is encoded once. Word
frequencies are heavily skewed, so the ids are joined back in two ways. A bounded set of the most
frequent words is broadcast. All other words go through a shuffle join with their positions and are
regrouped by document, while each document is shuffled only as its packed frequent-word ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.llm.batches import (
    get_list_lengths,
    offsets,
    set_default_batch_limit,
    split_batch,
)
from zaranda.llm.byte_bpe import ByteBpe
from zaranda.sources.workspace import materialize, scratch_tables

_MAX_FREQUENT_WORD_LENGTH = 32
# Every lookup rebuilds the frequent-word hash table, so it uses larger batches than other steps.
_WORDS_PER_LOOKUP = 1 << 21
_TOKENS_AT_ONCE = 1 << 18
_RARE_WORD_RANK = 0


def build_word_table(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encode_words(words.to_pylist()), pa.list_(pa.int32()))

    words_df = docs_df.select(F.explode(tokenizer.split("text")).alias("word"))
    return words_df.groupBy("word").count().withColumn("ids", encode_words("word"))


def encode_documents(
    docs_df: DataFrame, tokenizer: ByteBpe, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Tokenize the full text of every row, returning ``doc_id`` and ``token_ids``.

    Null and empty texts have no tokens. Special tokens in a text are encoded, but none are added.
    Duplicate rows, and rows with a duplicate or null id, are each encoded from their own text. At
    most ``max_broadcast_words`` words of up to 32 bytes are broadcast; this never affects the
    result. Batches grow severalfold during encoding, so the session is configured for small ones.
    """
    set_default_batch_limit(docs_df.sparkSession)
    join_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    with scratch_tables(docs_df.sparkSession) as store:
        lookup_df = store(build_word_table(docs_df, tokenizer))
        frequent_bc = docs_df.sparkSession.sparkContext.broadcast(
            _collect_frequent_words(lookup_df, max_broadcast_words)
        )
        words_df = docs_df.select(join_key, tokenizer.split("text").alias("words"))
        rare_df = _extract_rare_words(words_df, frequent_bc).dropDuplicates(["key"])
        exploded_df = rare_df.select(
            "key", F.posexplode("rare_words").alias("position", "word")
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        by_document = (
            exploded_df.join(lookup_df, "word").repartition("key").groupBy("key")
        )
        rare_ids_df = materialize(by_document.agg(ordered_ids.alias("rare_ids")))
    # A broadcast join would run packing, assembly and decoding in one task, with a worker for each.
    joined_df = _pack_ranks(words_df, frequent_bc).join(
        rare_ids_df.hint("merge"), "key", "left"
    )
    return _assemble_token_ids(joined_df, frequent_bc)


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode every row, returning ``doc_id``, ``token_ids`` and the decoded ``text``.

    Special tokens are included in the text. Null and unknown ids are skipped, a null array is
    treated as empty, and invalid UTF-8 is replaced with U+FFFD.

    The id-to-piece lookup table has one entry per vocabulary id. It is broadcast and applied
    map-side, which avoids exploding the id arrays into rows and regrouping them.
    """
    set_default_batch_limit(encoded_df.sparkSession)
    n_ids = max(tokenizer.pieces) + 1
    id_to_piece = pa.array(
        [tokenizer.pieces.get(token_id, b"") for token_id in range(n_ids + 1)]
    )
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(id_to_piece)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = []
        for chunk in split_batch(
            pa.record_batch({"ids": id_lists}),
            get_list_lengths(id_lists),
            _TOKENS_AT_ONCE,
        ):
            ids = chunk["ids"].flatten().fill_null(n_ids).to_numpy()
            pieces = pieces_bc.value.take(
                np.where((0 <= ids) & (ids < n_ids), ids, n_ids)
            )
            by_document = pa.ListArray.from_arrays(
                offsets(get_list_lengths(chunk["ids"])), pieces
            )
            contents = pc.binary_join(by_document, b"").to_pylist()
            texts += (content.decode(errors="replace") for content in contents)
        return pa.array(texts, pa.string())

    token_ids = F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")
    return encoded_df.select("doc_id", token_ids, decode_ids("token_ids").alias("text"))


def _collect_frequent_words(
    lookup_df: DataFrame, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Collect up to ``limit`` words and their ids, most frequent first, in whole count buckets."""
    short_df = lookup_df.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    count_bucket = F.floor(4 * F.log2("count"))
    total, cutoff = 0, -1
    for bucket, n_words in sorted(
        short_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        total += n_words
        if total > limit:
            cutoff = bucket
            break
    top_words = (
        short_df.filter(count_bucket > cutoff)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return top_words["word"].combine_chunks(), top_words["ids"].combine_chunks()


def _lookup_word_ranks(
    batches: Iterator[pa.RecordBatch], frequent_bc: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield document batches with their 1-based word ranks (0 if rare) and per-document offsets."""
    for batch in batches:
        for chunk in split_batch(
            batch, get_list_lengths(batch["words"]), _WORDS_PER_LOOKUP
        ):
            indices = pc.index_in(chunk["words"].flatten(), frequent_bc.value[0])
            yield chunk, indices.fill_null(-1).to_numpy() + 1, offsets(
                get_list_lengths(chunk["words"])
            )
    # The Python worker is reused and would otherwise hold on to the hash tables' memory.
    pa.default_memory_pool().release_unused()


def _extract_rare_words(words_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Return each document's ``rare_words`` in order, dropping documents that have none."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, ranks, starts in _lookup_word_ranks(batches, frequent_bc):
            rare_indices = np.flatnonzero(ranks == _RARE_WORD_RANK)
            words = docs["words"].flatten().take(rare_indices)
            word_lists = pa.ListArray.from_arrays(
                rare_indices.searchsorted(starts), words
            )
            yield pa.record_batch({"key": docs["key"], "rare_words": word_lists})

    schema = f"key {words_df.schema['key'].dataType.simpleString()}, rare_words array<string>"
    return words_df.mapInArrow(extract, schema).filter(F.size("rare_words") > 0)


def _pack_ranks(words_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Return each document's ``n_words`` and packed ``ranks``, averaging under 2 bytes per word."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for docs, ranks, starts in _lookup_word_ranks(batches, frequent_bc):
            # High bytes are mostly zero, so group bytes by significance for better compression.
            octets = ranks.astype("<i4").view(np.uint8).reshape(-1, 4)
            packed = [
                compressor.compress(octets[a:b].T.tobytes())
                for a, b in pairwise(starts)
            ]
            yield pa.record_batch(
                {"key": docs["key"], "n_words": np.diff(starts), "ranks": packed}
            )

    schema = f"key {words_df.schema['key'].dataType.simpleString()}, n_words long, ranks binary"
    return words_df.mapInArrow(pack, schema)


def _assemble_token_ids(joined_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Merge the token ids of frequent and rare words back into document order."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, batch["n_words"].to_numpy(), _TOKENS_AT_ONCE
            ):
                frequent_ids = frequent_bc.value[1]
                ranks = np.concatenate(
                    [_unpack_ranks(packed) for packed in chunk["ranks"].to_pylist()]
                )
                is_rare = ranks == _RARE_WORD_RANK
                indices = (
                    np.where(is_rare, len(frequent_ids) + np.cumsum(is_rare), ranks) - 1
                )
                ids = pa.concat_arrays(
                    [frequent_ids, chunk["rare_ids"].flatten()]
                ).take(indices)
                starts = ids.offsets.take(offsets(chunk["n_words"].to_numpy()))
                token_ids = pa.ListArray.from_arrays(starts, ids.values)
                yield pa.record_batch(
                    {"doc_id": chunk["key"].field(0), "token_ids": token_ids}
                )

    id_type = joined_df.schema["key"].dataType["doc_id"].dataType.simpleString()
    return joined_df.mapInArrow(assemble, f"doc_id {id_type}, token_ids array<int>")


def _unpack_ranks(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")
