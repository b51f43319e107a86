import random
from datetime import datetime, timedelta, timezone

from tests.llm.corpus import add_conflicting_columns
from tests.support import evaluate_column_function, make_df, collect_sorted_rows
from zaranda.llm.revisits import RECORD_SCHEMA, resolve_revisits
from zaranda.llm.urls import canonical_url

PROFILE_URI_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
NOT_MODIFIED_PROFILE = PROFILE_URI_PREFIX + "server-not-modified"


def make_timestamp(minutes):
    start = datetime(2024, 3, 10, tzinfo=timezone.utc)
    return None if minutes is None else start + timedelta(minutes=minutes)


def make_response(
    record_id, url, minutes, headers=None, status=200, truncated=None, payload=b"body"
):
    return (
        record_id,
        "response",
        url,
        make_timestamp(minutes),
        None,
        truncated,
        status,
        headers,
        "sha1:A",
        payload,
    )


def make_revisit(
    record_id, url, minutes, headers=None, profile=NOT_MODIFIED_PROFILE, digest=None
):
    return (
        record_id,
        "revisit",
        url,
        make_timestamp(minutes),
        profile,
        None,
        304,
        headers,
        digest,
        None,
    )


def run_resolve_revisits(spark, records):
    return resolve_revisits(
        add_conflicting_columns(make_df(spark, records, RECORD_SCHEMA))
    )


def test_canonical_url_normalises_equivalent_urls(spark):
    expected = {
        "HTTP://Example.ORG.:80": "http://example.org/",
        " <https://example.org:443/a/./b/../C?#top> ": "https://example.org/a/C",
        "https://u@a.example:80/%7e%2f/%zz/x/..?B=%41&a": "https://u@a.example:80/~%2F/%zz/?B=A&a",
        "http://[::1]:8080/../a//b": "http://[::1]:8080/a//b",
        **dict.fromkeys(["/relative", "http:///path", "", None]),
    }
    assert evaluate_column_function(spark, canonical_url, expected) == expected


def test_latest_prior_response_matches_brute_force(spark):
    rng = random.Random(18)
    events = [
        (f"r{n:03}", min(rng.randrange(12), 6), 20 * rng.randrange(60))
        for n in range(500)
    ]
    responses, revisits = events[:120], events[120:]
    records = [
        make_response(record_id, f"http://a.example/{page}", minutes)
        for record_id, page, minutes in responses * 2
    ]
    records += [
        make_revisit(record_id, f"HTTP://a.example:80/{page}#x", minutes)
        for record_id, page, minutes in revisits
    ]

    def get_latest_response_id(page, revisit_time):
        candidates = [
            (time, record_id)
            for record_id, response_page, time in responses
            if response_page == page and time < revisit_time
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        (record_id, get_latest_response_id(page, minutes))
        for record_id, page, minutes in revisits
    ]
    assert (
        collect_sorted_rows(
            run_resolve_revisits(spark, records), "record_id", "response_id"
        )
        == expected
    )


def test_revisit_resolution_outcomes(spark):
    url, weak_etag_url, no_validators_url = (
        f"https://a.example/{name}" for name in ("page", "weak", "bare")
    )
    etag_headers = [("ETag", '"1"')]
    records = [
        make_response("old", url, 0, [("ETag", '"0"')]),
        make_response("new", url, 10, [*etag_headers, ("Last-Modified", "Monday")]),
        make_response("partial", url, 11, status=206),
        make_response("cut", url, 12, truncated="length"),
        make_response("bodiless", url, 13, payload=None),
        make_response("undated", url, None),
        make_response("weakly tagged", weak_etag_url, 0, [("etag", 'W/"1"')]),
        make_response(None, no_validators_url, 0, [None, (None, "x")], payload=b""),
        make_revisit(
            "another profile",
            url,
            20,
            etag_headers,
            PROFILE_URI_PREFIX + "identical-payload-digest",
        ),
        (None,) * 10,
    ]
    cases = [
        (make_revisit("same tag", url, 20, [("etag", ' "1" ')]), "resolved"),
        (make_revisit("same tag", url, 20, [("etag", ' "1" ')]), "resolved"),
        (
            make_revisit("weak tag", url, 20, [("ETag", 'W/"1"')], profile=None),
            "resolved",
        ),
        (make_revisit("same date", url, 20, [("Last-Modified", "Monday")]), "resolved"),
        (make_revisit("same digest", url, 20, digest="sha1:A"), "resolved"),
        (make_revisit("no validators", no_validators_url, 20), "resolved"),
        (
            make_revisit(
                "old tag", url, 20, [("ETag", '"0"'), ("Last-Modified", "Monday")]
            ),
            "mismatch",
        ),
        (
            make_revisit("other date", url, 20, [("Last-Modified", "Friday")]),
            "mismatch",
        ),
        (
            make_revisit("other digest", url, 20, etag_headers, digest="sha1:B"),
            "mismatch",
        ),
        (make_revisit("strong for weak", weak_etag_url, 20, etag_headers), "mismatch"),
        (make_revisit("says nothing", url, 20), "unvalidated"),
        (make_revisit("same instant", url, 0, etag_headers), "no_response"),
        (make_revisit("no url", None, 20), "unaddressed"),
        (make_revisit("no date", url, None), "unaddressed"),
    ]

    result_df = run_resolve_revisits(spark, records + [record for record, _ in cases])

    assert collect_sorted_rows(result_df, "record_id", "outcome") == sorted(
        (row[0], outcome) for row, outcome in cases
    )
    assert all(
        (row.payload is None) == (row.outcome != "resolved")
        for row in result_df.collect()
    )


def test_only_permitted_headers_are_updated(spark):
    url = "https://a.example/"
    body = b"long " * 500_000
    stored_headers = [("Content-Length", "9"), ("Vary", "a"), ("vary", "b")]
    stored_headers += [("Server", "s"), ("X-Hop", "1")]
    revisit_headers = [
        ("content-length", "0"),
        ("VARY", "c"),
        ("Connection", "close, x-hop"),
        ("X-Hop", "2"),
    ]
    revisit_headers += [("Link", "d"), ("Link", "e")]

    records = [
        make_response("full", url, 0, stored_headers, payload=body),
        make_revisit("again", url, 5000, revisit_headers),
    ]
    (actual,) = run_resolve_revisits(spark, records).collect()

    assert actual.payload == body
    assert actual.http_headers == [
        stored_headers[0],
        *stored_headers[3:],
        revisit_headers[1],
        *revisit_headers[4:],
    ]


def test_empty_archive_returns_no_revisits(spark):
    assert run_resolve_revisits(spark, []).collect() == []
