"""Report queries that each apply a corpus operator to a full table in a Parquet directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.llm import markov, mixing, quality, secret_scan, tokenization
from zaranda.llm.byte_bpe import ByteBpe
from zaranda.llm.embedding_duplicates import embedding_groups
from zaranda.llm.html_extraction import extract_main_text
from zaranda.llm.line_dedup import deduplicate_lines
from zaranda.llm.minhash import MinHash
from zaranda.llm.near_duplicates import near_duplicate_groups

# Weights assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``NAME.parquet`` dataset from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and mark one per group as kept."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = ByteBpe.load()
    encoded = tokenization.encode_documents(
        read_table(spark, sf_dir, "documents"), tokenizer
    )
    decoded = tokenization.decode_documents(encoded, tokenizer)
    # Serialise the ids as a JSON array to avoid creating a separate string for each one.
    ids_json = F.to_json("token_ids").cast("binary")
    ids_csv = F.substring("bracketed", 2, F.length("bracketed") - 2)
    return decoded.withColumn("bracketed", ids_json).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93 and mark one per group as kept."""
    return embedding_groups(read_table(spark, sf_dir, "embeddings"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the secrets in each document, with counts and a digest of the known-pattern matches."""
    docs = read_table(spark, sf_dir, "documents")
    model = markov.fit_randomness_model(markov.generate_labelled_samples(docs))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    return secret_scan.scan_documents(docs, model).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted corpus of the same size."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "document.source",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document with a model trained on 80% of the labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return quality.classify_documents(docs, labels)


def deduplicate_corpus_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier corpus line."""
    cleaned = deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("document.doc_id", "text", n_removed, "removed_lines")
