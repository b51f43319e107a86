"""Tests for parsing, validating and normalizing raw text: numbers, dates, blanks and names."""

import csv
import io
import random
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_column_function, make_df
from zaranda import CLIMA, RINDE
from zaranda.functions import csv_text, names
from zaranda.functions import values as V

UNPARSEABLE_VALUES = [None, "", " ", "mucho", "1,5", "12 mm", "1_0", "１２"]
NON_FINITE_VALUES = ["NaN", "nan", "inf", "-Infinity", "1e999"]


def make_expected_results(true_inputs, false_inputs):
    return dict.fromkeys(true_inputs, True) | dict.fromkeys(false_inputs, False)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "bounds", RINDE.ranges + CLIMA.ranges, ids=lambda bounds: bounds.column
)
def test_range_checks_distinguish_in_range_out_of_range_and_unparseable(
    spark, settings, bounds, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    low, high = bounds.low, bounds.high
    in_range = [str(low), str(high), "-0", " 7 ", "+8.", ".5", "1e1", "12d"]
    out_of_range = [str(low - 0.1), str(high + 0.1), *NON_FINITE_VALUES]
    raw_values = in_range + out_of_range + UNPARSEABLE_VALUES

    actual = evaluate_column_function(
        spark, lambda col: V.is_in_range(col, low, high), raw_values
    )
    assert actual == make_expected_results(in_range, out_of_range + UNPARSEABLE_VALUES)
    actual = evaluate_column_function(
        spark, lambda col: V.is_out_of_range(col, low, high), raw_values
    )
    assert actual == make_expected_results(out_of_range, in_range + UNPARSEABLE_VALUES)


def test_missing_bound_is_treated_as_unbounded(spark):
    expected = make_expected_results(["-1", "-inf"], ["1e300", "inf", "NaN", None])
    assert (
        evaluate_column_function(
            spark, lambda col: V.is_out_of_range(col, 0, None), expected
        )
        == expected
    )


def test_matching_date_format_does_not_imply_valid_date(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    format_only = ["2023-02-29", "2023-13-45", "0000-01-01", "2023-05-15\n"]
    malformed = [
        "15-05-2023",
        "2023/05/15",
        "2023-5-1",
        " 2023-05-15",
        "２０２３-05-15",
        "",
        None,
    ]
    raw_values = valid_dates + format_only + malformed

    assert evaluate_column_function(
        spark, V.is_date_shaped, raw_values
    ) == make_expected_results(valid_dates + format_only, malformed)
    assert evaluate_column_function(
        spark, V.is_real_date, raw_values
    ) == make_expected_results(valid_dates, format_only + malformed)
    assert evaluate_column_function(spark, V.to_real_date, valid_dates[:1]) == {
        "2024-02-29": date(2024, 2, 29)
    }


def test_whitespace_is_present_but_blank(spark):
    non_blank = ["dato", "0", "null", " x", "~~", "ñ", "\u200b"]
    blank = [" ", "\t\n", "\xa0", "\u2003\u3000"]
    raw_values = non_blank + blank + ["", None]

    assert evaluate_column_function(
        spark, V.is_present, raw_values
    ) == make_expected_results(non_blank + blank, ["", None])
    assert evaluate_column_function(
        spark, V.is_not_blank, raw_values
    ) == make_expected_results(non_blank, blank + ["", None])


def test_sanitize_replaces_each_unsafe_code_point_with_one_underscore(spark):
    expected = {
        "L-1": "L_1",
        "007": "007",
        "Peñón 🌽": "Pe__n__",
        "../a=b": "___a_b",
        None: None,
    }
    assert evaluate_column_function(spark, V.sanitize, expected) == expected


def test_percentages_round_half_to_even(spark):
    counts_df = make_df(
        spark, [(1, 800), (3, 800), (201, 20000), (1, 3), (0, 0)], "k long, n long"
    )
    actual = [
        value for (value,) in counts_df.select(V.rounded_percentage("k", "n")).collect()
    ]
    assert actual == [0.12, 0.38, 1.0, 33.33, None]


def test_name_normalization_matches_in_python_and_spark(spark):
    raw_names = [" Lote ID ", "AÑO", "fecha  cosecha", "\xa0rinde\t"]
    expected = dict(zip(raw_names, ["lote_id", "año", "fecha__cosecha", "rinde"]))

    assert {name: names.normalize_name(name) for name in raw_names} == expected
    assert evaluate_column_function(spark, names.normalized_name, raw_names) == expected


def test_trim_preserves_long_run_of_internal_spaces(spark):
    name = "a" + " " * 200_000 + "b"
    assert list(
        evaluate_column_function(spark, names.trim_white_space, [f" {name} "]).values()
    ) == [name]


def test_fold_lot_id_matches_unicode_decomposition(spark):
    def fold_in_python(text):
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_").lstrip("0")

    code_points = [*range(0x20, 0x500), *range(0x1E00, 0x2300)]
    lot_ids = [f"a{chr(code_point)}b" for code_point in code_points] + [
        " 007 ",
        "0_0",
        "--",
        "PEÑÓN",
        "🌽1",
    ]
    assert evaluate_column_function(spark, names.fold_lot_id, lot_ids) == {
        text: fold_in_python(text) for text in lot_ids
    }


def test_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(3)
    expected = {}
    for _ in range(300):
        field_count = rng.randint(2, 6)
        fields = [
            "".join(rng.choices('ab ,";\\ñ', k=rng.randint(0, 5)))
            for _ in range(field_count)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields

    def parse_csv_line(line):
        return F.transform(csv_text.split_fields(line), csv_text.unquote)

    assert evaluate_column_function(spark, parse_csv_line, expected) == expected
