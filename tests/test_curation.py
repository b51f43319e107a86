"""Tests for curating raw CSV files into partitioned tables."""

import random
from pathlib import Path

import pytest

from tests.support import (
    list_data_files,
    collect_sorted_rows,
    uploads,
    write_text,
    make_yields_df,
)
from zaranda import CLIMA, RINDE
from zaranda.operators.curation import validate_rows
from zaranda.plans.curation import curate_csv, curate_uploads, load_curated

HEADER = ",".join(RINDE.columns)


def list_partitions(path):
    return {str(Path(name).parent) for name in list_data_files(path)}


def test_rejected_row_values_are_nulled_before_shuffle(spark):
    validated_df = validate_rows(
        make_yields_df(spark, [("A", None, "a long note", "")]), RINDE
    )
    assert collect_sorted_rows(validated_df) == [(*[None] * 7, False, 2)]


def test_weather_load_derives_campaign_from_date_and_is_idempotent(
    spark, landing, folder
):
    for _ in range(2):
        result = curate_csv(
            spark, CLIMA, f"{landing}/clima_diario.csv", f"{folder}/out"
        )
        assert collect_sorted_rows(result.table.read()) == [
            ("007", "2022-12-31", "50", "500", "2022", "007"),
            ("Norte 1", "2023-04-01", "18.5", "4", "2023", "Norte_1"),
            ("Norte 1", "2023-04-02", "-20", "0", "2023", "Norte_1"),
        ]


def test_normalises_column_names_and_drops_only_intermediate_columns(spark, folder):
    csv_text = " Lote ID ,CAMPANA,Rinde,Fecha Cosecha,Humedad,rinde_num,lote\nA,23,5,2023-01-01,14,x,y"
    result = curate_csv(
        spark, RINDE, write_text(f"{folder}/in.csv", csv_text), f"{folder}/out"
    )

    assert result.table.read().first().asDict() == {
        "lote_id": "A",
        "rinde": "5",
        "fecha_cosecha": "2023-01-01",
        "humedad": "14",
        "campana": "23",
        "lote": "A",
    }


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (f"{HEADER},Lote ID", "collide once normalised: lote_id"),
        ("lote_id,rinde", "lacks"),
    ],
)
def test_invalid_header_raises_value_error(spark, folder, header, complaint):
    with pytest.raises(ValueError, match=complaint):
        curate_csv(
            spark, RINDE, write_text(f"{folder}/in.csv", header), f"{folder}/out"
        )


def test_dynamic_partition_overwrite_preserves_other_partitions(spark, folder):
    initial_rows = [("A", "2023", "1", "2023-01-01"), ("B", "2023", "2", "2023-01-01")]
    update_rows = [
        ("A", "2023", "rejected", "2023-01-01"),
        ("B", "2023", "3", "2023-01-01"),
    ]
    load_curated(make_yields_df(spark, initial_rows), RINDE, folder)
    original_files = list_data_files(f"{folder}/campana=2023/lote=A")

    result = load_curated(
        make_yields_df(spark, update_rows), RINDE, folder, touched_only=True
    )

    assert collect_sorted_rows(result.table.read(), "lote_id", "rinde") == [
        ("A", "1"),
        ("B", "3"),
    ]
    assert list_data_files(f"{folder}/campana=2023/lote=A") == original_files


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    raw_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "'hot' AS lote_id",
        "'2023' AS campana",
        "string(id / 2) AS rinde",
        "'2023-01-01' AS fecha_cosecha",
    )
    result = load_curated(raw_df, RINDE, folder)

    assert result.rows_kept == result.table.read().count() == 40_000
    assert len(list_data_files(folder)) >= 4


def test_merges_upload_schemas_and_reports_skipped_files(spark, folder):
    uploads_df = uploads(
        spark,
        ("rinde_lotes_1.csv", f"{HEADER}\nA,2023,1,2023-01-01"),
        (
            "rinde_lotes_2.csv",
            f"Humedad,{HEADER},fecha_valida\n14,B,2023,2,2023-01-01,si",
        ),
        ("rinde_lotes_3.csv", "lote_id,rinde\nC,3"),
        ("rinde_lotes_4.csv", ""),
    )
    result = curate_uploads(uploads_df, RINDE, f"{folder}/out", f"{folder}/skipped")

    assert set(result.table.read().columns) == {*RINDE.curated_columns, "humedad"}
    assert collect_sorted_rows(result.table.read(), "lote_id", "humedad") == [
        ("A", None),
        ("B", "14"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/skipped"), "nombre", "reason"
    ) == [
        ("rinde_lotes_3.csv", "missing_column"),
        ("rinde_lotes_4.csv", "no_header"),
    ]


def test_curates_very_wide_upload_alongside_standard_upload(spark, folder):
    extra_columns = [f"sensor_{i:04}" for i in range(2001)]
    extra_fields = ",".join(extra_columns)
    uploads_df = uploads(
        spark,
        ("rinde_lotes_1.csv", f"{HEADER}\nA,2023,1,2023-01-01"),
        (
            "rinde_lotes_2.csv",
            f"{HEADER},{extra_fields}\nB,2023,2,2023-01-01,{extra_fields}",
        ),
    )
    result = curate_uploads(uploads_df, RINDE, f"{folder}/out", f"{folder}/skipped")

    assert collect_sorted_rows(result.table.read(), "lote_id", *extra_columns) == [
        ("A", *[None] * 2001),
        ("B", *extra_columns),
    ]
