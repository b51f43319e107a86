"""Extract the main text of web pages using a wrapper (page template) inferred for each host."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.llm.html_tokens import parse_page
from zaranda.llm.layouts import LayoutIndex
from zaranda.llm.main_text import find_main_blocks
from zaranda.llm.text import null_to_empty
from zaranda.llm.urls import extract_host
from zaranda.llm.wrappers import Term, generalise
from zaranda.sources.workspace import materialize

# A host's partial wrappers are merged in this many salt buckets before the final single-task merge.
_NUM_SALT_BUCKETS = 64
_MAX_HOSTS_IN_MEMORY = 256
# Larger wrappers are sent once per salt bucket instead of being joined to every page.
_MAX_JOINED_WRAPPER_BYTES = 100_000


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` from the pages' ``url`` and ``html`` columns.

    Pages are aligned within each partition, so only wrappers are shuffled, regardless of host size.
    Every page contributes. ``max_terms`` only limits alignment cost: once a wrapper exceeds it,
    smaller pages accumulate in a separate partial wrapper, and all partials are merged at the end.
    """
    rows = pages.select(
        extract_host(F.col("url")).alias("host"), null_to_empty("html").alias("wrapper")
    )
    rows = rows.filter(F.col("host") != "")
    wrappers = _merge_wrappers_by_host(
        rows, lambda html: parse_page(html)[0], max_terms
    )
    for keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(_NUM_SALT_BUCKETS))],
        ["host"],
    ):
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = _merge_wrappers_by_host(partitioned, Term.from_json, max_terms)
    return wrappers


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Return the page's text blocks that match the wrapper's article slots, one per line."""
    return _extract_text(html, wrapper and LayoutIndex(wrapper))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    ``wrappers`` may come from an earlier :func:`infer_wrappers` call; otherwise they are inferred
    from ``pages``. Null or empty HTML and pages without an article yield empty text. A page with no
    wrapper, a null URL or no host is used as its own wrapper. Duplicate rows are preserved, and
    duplicate pages do not cause their text to be classified as template text.
    """
    wrappers = materialize(infer_wrappers(pages) if wrappers is None else wrappers)

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_index = lru_cache(_MAX_HOSTS_IN_MEMORY)(
            lambda raw: raw and LayoutIndex(Term.from_json(raw))
        )
        texts = [
            _extract_text(html.as_py(), load_index(raw.as_py()))
            for html, raw in zip(htmls, wrapper_jsons)
        ]
        return pa.array(texts, pa.string())

    host = extract_host(F.col("url")).alias("host")
    html = null_to_empty("html").alias("html")
    rows = pages.select("page_id", "url", html, host)
    wrappers = wrappers.select("host", "wrapper").filter(F.col("host") != "")
    is_oversized = F.octet_length("wrapper") > _MAX_JOINED_WRAPPER_BYTES
    oversized_hosts = F.broadcast(wrappers.filter(is_oversized).select("host"))
    joined = rows.join(oversized_hosts, "host", "anti").join(
        wrappers.filter(~is_oversized), "host", "left"
    )
    texts = joined.select(
        "page_id", "url", extract_text_udf("html", "wrapper").alias("text")
    )
    remaining_rows = rows.join(oversized_hosts, "host", "semi")
    return texts.union(
        _extract_texts_by_bucket(remaining_rows, wrappers.filter(is_oversized))
    )


def _extract_text(html: str, layout_index: LayoutIndex | None) -> str:
    page_wrapper, blocks = parse_page(html, numbered=True)
    aligned = (
        generalise(layout_index.of(page_wrapper), page_wrapper)
        if layout_index
        else page_wrapper
    )
    return "\n".join(blocks[index] for index in find_main_blocks(aligned, blocks))


def _extract_texts_by_bucket(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text per host and salt bucket, with a wrapper row sorted ahead of each bucket."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_by_host: dict[str, LayoutIndex] = {}
        for batch in batches:
            texts = []
            for host, html, wrapper_json in zip(
                batch["host"], batch["html"], batch["wrapper"]
            ):
                if wrapper_json.is_valid:
                    index_by_host = {
                        host.as_py(): LayoutIndex(Term.from_json(wrapper_json.as_py()))
                    }
                else:
                    texts.append(
                        _extract_text(html.as_py(), index_by_host.get(host.as_py()))
                    )
            page_batch = batch.select(["page_id", "url"]).filter(
                batch["wrapper"].is_null()
            )
            yield page_batch.append_column("text", pa.array(texts, pa.string()))

    rows = rows.withColumn(
        "lot", F.pmod(F.xxhash64("page_id", "url"), F.lit(_NUM_SALT_BUCKETS))
    )
    wrapper_rows = rows.select("host", "lot").distinct().join(wrappers, "host")
    salted = rows.unionByName(wrapper_rows, allowMissingColumns=True).repartition(
        "host", "lot"
    )
    schema = salted.select("page_id", "url", F.col("html").alias("text")).schema
    return salted.sortWithinPartitions("host", F.isnull("wrapper")).mapInArrow(
        extract_partition, schema
    )


def _merge_wrappers_by_host(
    rows: DataFrame, parse: Callable[[str], Term], max_terms: int
) -> DataFrame:
    """Merge each host's rows into a wrapper within each partition."""

    def push_sample(stack: list[tuple[Term, int]], sample: Term) -> None:
        """Push a sample, amortising alignment by deferring large wrappers until it is half their size."""
        size = sample.size()
        while stack and stack[-1][1] <= max(max_terms, 2 * size):
            sample = generalise(stack.pop()[0], sample)
            size = sample.size()
        stack.append((sample, size))

    def to_record_batch(stacks: dict[str, list[tuple[Term, int]]]) -> pa.RecordBatch:
        wrappers = (
            reduce(generalise, (term for term, _ in stack)) for stack in stacks.values()
        )
        return pa.record_batch(
            {"host": list(stacks), "wrapper": list(map(Term.to_json, wrappers))}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stacks: dict[str, list[tuple[Term, int]]] = {}
        for batch in batches:
            for host, source in zip(batch["host"].to_pylist(), batch["wrapper"]):
                if host not in stacks and len(stacks) == _MAX_HOSTS_IN_MEMORY:
                    yield to_record_batch(stacks)
                    stacks = {}
                push_sample(stacks.setdefault(host, []), parse(source.as_py()))
        if stacks:
            yield to_record_batch(stacks)

    return rows.mapInArrow(merge_partition, "host string, wrapper string")
