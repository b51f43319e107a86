"""Resolve WARC "not modified" revisit records to their original content.

A crawler that receives 304 Not Modified stores only the headers. The body comes from the latest
earlier full response for the same URL, provided their validators match (RFC 9111, section 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.llm.text import let
from zaranda.llm.urls import canonical_url
from zaranda.operators.frames import select_without_inlining
from zaranda.sources.workspace import materialize

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    f"truncated string, http_status int, http_headers {HEADERS_SCHEMA}, payload_digest string, "
    "payload binary"
)

# Headers a 304 must not update: hop-by-hop headers and those describing the stored payload.
_PROTECTED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
_MICROSECONDS_PER_HOUR = 3_600_000_000


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which follow ``RECORD_SCHEMA``.

    These are revisits with the ``server-not-modified`` profile, or no profile and status 304. Each
    is matched to the latest strictly earlier full response (status 200, not truncated, with a
    payload) for its canonical URL; timestamp ties are broken by the greatest ``record_id``.

    Returns ``record_id``, ``url``, ``warc_date``, ``outcome``, ``response_id``, ``response_date``
    and, if resolved, the merged ``http_headers``, ``payload_digest`` and ``payload``. Outcomes:

    - ``unaddressed``: the revisit lacks a date or valid URL. Responses missing either are ignored.
    - ``no_response``: there is no earlier full response.
    - ``mismatch``: digests or ETags differ, or Last-Modified differs when ETags cannot be compared.
      Older responses are not tried, because the archive has missed a change.
    - ``unvalidated``: one side has a validator, but none can be compared.
    - ``resolved``: validators match, or neither side has any.

    Null headers are treated as empty. Duplicate revisits each produce a row; duplicate responses
    are deduplicated.
    """
    warc_type = F.lower("warc_type")
    status = F.col("http_status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & F.isnull("truncated")
        & ~F.isnull("payload")
    )
    is_not_modified = F.coalesce(
        F.col("profile").endswith("server-not-modified"), status == 304
    )

    revisits = materialize(
        _add_join_keys(records.filter((warc_type == "revisit") & is_not_modified))
    )
    responses = materialize(
        _add_join_keys(records.filter(is_full), "payload")
        .dropna(subset=["url", "at"])
        .groupBy("url", F.col("at").alias("response_at"))
        .agg(F.max("record").alias("response"))
    )
    matched = revisits.join(_as_of_join(revisits, responses), ["url", "at"], "left")
    matched = matched.join(responses, ["url", "response_at"], "left")

    revisit = F.col("record")
    response = F.col("response")
    is_resolved = F.col("outcome") == "resolved"
    return matched.withColumn("outcome", _classify_outcome(revisit, response)).select(
        "record.record_id",
        "url",
        F.timestamp_micros("at").alias("warc_date"),
        "outcome",
        response["record_id"].alias("response_id"),
        F.timestamp_micros("response_at").alias("response_date"),
        F.when(
            is_resolved, _merge_headers(response["headers"], revisit["headers"])
        ).alias("http_headers"),
        F.when(is_resolved, response["payload_digest"]).alias("payload_digest"),
        F.when(is_resolved, response["payload"]).alias("payload"),
    )


def _add_join_keys(records: DataFrame, *extra_columns: str) -> DataFrame:
    named_headers = F.filter("http_headers", lambda header: header["name"].isNotNull())
    headers = F.coalesce(named_headers, F.array().cast(HEADERS_SCHEMA))
    record = F.struct(
        "record_id",
        "payload_digest",
        _get_header(headers, "etag").alias("etag"),
        _get_header(headers, "last-modified").alias("modified"),
        headers.alias("headers"),
        *extra_columns,
    )
    url = canonical_url(F.col("target_uri"))
    timestamp_micros = F.unix_micros("warc_date")
    return select_without_inlining(
        records, {"url": url, "at": timestamp_micros, "record": record}
    )


def _as_of_join(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the latest earlier ``response_at`` for each ``url`` and ``at``, using only join keys.

    A URL can have an unbounded number of fetches, so its distinct timestamps are partitioned by
    hour. Only one row per hour is needed to forward-fill the latest response into later hours.
    """
    response_keys = responses.select(
        "url", F.col("response_at").alias("at"), "response_at"
    )
    revisit_keys = revisits.select("url", "at").dropna()
    timeline = (
        response_keys.unionByName(revisit_keys, allowMissingColumns=True)
        .groupBy("url", "at")
        .agg(F.max("response_at").alias("fetched"))
        .withColumn("hour", F.floor(F.col("at") / _MICROSECONDS_PER_HOUR))
    )

    def get_previous_fetch(order_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return F.max("fetched").over(window.rowsBetween(Window.unboundedPreceding, -1))

    hourly = timeline.groupBy("url", "hour").agg(F.max("fetched").alias("fetched"))
    filled = hourly.select(
        "url", "hour", get_previous_fetch("hour", "url").alias("carried")
    )
    latest = F.coalesce(get_previous_fetch("at", "url", "hour"), "carried")
    return timeline.join(filled, ["url", "hour"]).select(
        "url", "at", latest.alias("response_at")
    )


def _classify_outcome(revisit: Column, response: Column) -> Column:
    """Classify a revisit by comparing its validators with those of the matched response.

    A weak ETag in the 304 matches a weak or strong stored ETag; a strong one requires a strong one.
    """
    etag = revisit["etag"]
    stored_etag = response["etag"]
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    validator_matches = F.coalesce(
        etag_matches, revisit["modified"] == response["modified"]
    )
    digest_matches = revisit["payload_digest"] == response["payload_digest"]
    no_validators = F.coalesce(
        etag, stored_etag, revisit["modified"], response["modified"]
    ).isNull()
    return (
        F.when(F.isnull("url") | F.isnull("at"), "unaddressed")
        .when(response.isNull(), "no_response")
        .when(~digest_matches | ~validator_matches, "mismatch")
        .when(digest_matches | validator_matches | no_validators, "resolved")
        .otherwise("unvalidated")
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _get_header(headers: Column, name: str) -> Column:
    return F.nullif(F.trim(F.get(_get_header_values(headers, name), 0)), F.lit(""))


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert the 304's updatable headers into the stored ones, replacing all values per name."""

    def drop_headers(headers: Column, names: Column) -> Column:
        def apply_filter(excluded: Column) -> Column:
            return F.filter(
                headers, lambda h: ~F.array_contains(excluded, F.lower(h["name"]))
            )

        return let(names, apply_filter)

    def apply_updates(allowed_updates: Column) -> Column:
        updated_names = F.transform(
            allowed_updates, lambda header: F.lower(header["name"])
        )
        return F.concat(drop_headers(stored, updated_names), allowed_updates)

    hop_by_hop = F.split(
        F.lower(F.array_join(_get_header_values(updates, "connection"), ",")), r"[\s,]+"
    )
    return let(
        drop_headers(updates, F.concat(F.lit(_PROTECTED_HEADERS), hop_by_hop)),
        apply_updates,
    )
