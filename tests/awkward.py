"""A small archive of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from zaranda.sources.archive import SCHEMAS, archive_path

LOT_IDS = [
    *("007", "7", "L-1", "L_1", " L-1", "Peñón 🌽", "PEÑÓN", "null", "#1", "0_0"),
    *('a"b,c\\', "two\nlines", "two\r\nlines", " ", "\xa0", "", None),
]
CAMPAIGNS = ["2022", "2023", "2023", "2022/23", "2022-23", " ", "", None]
DATES = [
    *(
        "2022-12-30",
        "2022-12-31",
        "2023-01-01",
        "2023-01-02",
        "2023-01-09",
        "2023-01-18",
    )
    * 3,
    *(
        "2023-13-45",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2023-01-03\n",
    ),
    *(
        "02/01/2023",
        "2023/01/04",
        "2023-1-5",
        " 2023-01-06",
        "２０２３-０１-０７",
        "",
        None,
    ),
]
NUMBERS = [
    *("0", "-0", "5", "5.0", " 7 ", "+8.", ".5", "1e1", "12d", "50") * 4,
    *("-20", "-20.1", "50.1", "500", "501", "2000", "20000", "20000.1", "1e999"),
    *(
        "NaN",
        "-inf",
        "Infinity",
        "3,5",
        "1,000,5",
        "9 mm",
        "１２",
        '"no, "',
        " ",
        "",
        None,
    ),
]
# Covers both sides of a year boundary and a period boundary, a time in the DST gap, and
# arrival gaps of exactly 360 hours and just over.
ARRIVAL_TIMESTAMPS = [
    datetime(2020, 6, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 16),
    datetime(2023, 1, 31, 0, 0, 0, 1),
    datetime(2023, 3, 12, 2, 30),
]

WEATHER_HEADER = "lote_id,fecha,temperatura,precipitacion"
YIELD_HEADER = "lote_id,campana,rinde,fecha_cosecha"
UPLOADS = [
    (
        "clima_diario_1.csv",
        f"\ufeff\n \t\n{WEATHER_HEADER}\r\nA,2023-01-01,1,2\rB,,60,\n\n",
    ),
    (
        "clima_diario_2.csv",
        f'{WEATHER_HEADER}\nA\n{WEATHER_HEADER}\n"",x,"1,5", 2 ,,\n,,,\n\xa0',
    ),
    (
        "clima_diario_3.csv",
        '"Fecha", LOTE ID ,precipitacion,temperatura\n2023-01-01,"A,1",0,5',
    ),
    ("clima_diario_4.csv", f"{WEATHER_HEADER},Lote ID\n,2023-01-01,NaN,1,B"),
    ("clima_diario_5.csv", WEATHER_HEADER.replace(",", ";") + "\nA;2023-01-01;1,5;2"),
    ("clima_diario_6.csv", WEATHER_HEADER),
    ("clima_diario_7.csv", ""),
    ("clima_diario_8.csv", ""),
    ("clima_diario_9.csv.tmp", f"{WEATHER_HEADER}\nA,2023-01-01,1,2"),
    ("Rinde_lotes_1.csv", f"{YIELD_HEADER}\nA,2023,1,2023-01-01"),
    ("rinde_lotes_2.csv", ""),
    (
        "rinde_lotes_3.csv",
        f"{YIELD_HEADER}\n007,22/23,1,2023-13-45\n7,2023,-1,2023-01-01\n" * 2,
    ),
    (
        "rinde_lotes_4.csv",
        f"{YIELD_HEADER}\n007,22/23,1,2023-13-45\n7,2023,-1,2023-01-01\n" * 2,
    ),
    (
        "rinde_lotes_5.csv",
        f"{YIELD_HEADER},AÑO,a.b`c,Lote,rinde_num\nA,2023,1,2023-01-01,x,y,z,w",
    ),
    (
        "rinde_lotes_6.csv",
        f'header,extras,{YIELD_HEADER}\n"{"x, " * 3000}",e,A,2023,1,2023-01-01',
    ),
    ("rinde_lotes_7.csv", f"{YIELD_HEADER},\nA,2023,1,2023-01-01,x"),
    ("rinde_lotes_8.csv", "lote_id,rinde\n" + "A,30000\n" * 31 + ",1"),
]


def write_archive(archive_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet archive. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            archive_path(archive_dir, name),
        )
    return archive_dir


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    stuck_sensor_rows = [
        (
            "L-1",
            str(date(2022, 12, 27) + timedelta(n)),
            value,
            "0",
            99,
            ARRIVAL_TIMESTAMPS[3],
        )
        for n, value in enumerate(["0", "-0", "0.0"] * 3)
    ]
    constant_rows = [("S", *row[1:]) for row in stuck_sensor_rows]
    # Months at or just above the minimum day count for comparison, plus one a day short.
    monthly_rows = [
        (
            "M",
            str(month_start + timedelta(n)),
            str(n % 7 + n_days),
            str(n % 3),
            97,
            ARRIVAL_TIMESTAMPS[3],
        )
        for month_start, n_days in (
            (date(2020, 1, 1), 19),
            (date(2021, 1, 1), 20),
            (date(2022, 1, 1), 21),
            (date(2022, 2, 1), 22),
        )
        for n in range(n_days)
    ]
    foreign_format_rows = [
        ("F", date_str, temperature, "0", 98, ARRIVAL_TIMESTAMPS[3])
        for date_str in (
            "2023-15-01",
            "2023-02-01",
            "2023-01-01",
            "2022-17-12",
            "2022-16-12",
        )
        for temperature in ("122", "122.1", "68", "50.5", "41")
    ]
    swapped_date_rows = [
        ("W", f"2023-{d}", "5", "1", 96, ARRIVAL_TIMESTAMPS[3])
        for d in ("01-10", "11-01", "01-12")
    ]
    time_series_rows = (
        stuck_sensor_rows
        + constant_rows
        + monthly_rows
        + foreign_format_rows
        + swapped_date_rows
    )
    return {
        "rinde_lotes": _generate_deliveries(rng, LOT_IDS, CAMPAIGNS, NUMBERS, DATES),
        "clima_diario": _generate_deliveries(rng, LOT_IDS, DATES, NUMBERS, NUMBERS)
        + time_series_rows,
        "archivos_landing": [
            (n, name, rng.choice(ARRIVAL_TIMESTAMPS), text)
            for n, (name, text) in enumerate(UPLOADS)
        ],
        "dq_historial": [
            (f"db/{n}.json", text)
            for n, text in enumerate(_generate_quality_reports(rng))
        ],
        "metricas": _generate_metric_points(rng),
        "reglas_dq": [(n, *rule) for n, rule in enumerate(_build_rules())],
    }


def _generate_deliveries(rng: random.Random, *value_pools: list) -> list[tuple]:
    rows = []
    for delivery_id in range(24):
        arrived_at = rng.choice(ARRIVAL_TIMESTAMPS)
        records = [
            tuple(map(rng.choice, value_pools)) for _ in range(rng.randint(1, 50))
        ]
        records += records[:2]
        rows += [(*record, delivery_id, arrived_at) for record in records]
        # Redeliveries are reversed, with nulls for empty strings; some also omit one duplicate.
        redelivered = [
            tuple(value or None for value in record) for record in reversed(records)
        ]
        if delivery_id % 4 < 2:
            arrived_at = rng.choice(ARRIVAL_TIMESTAMPS)
            rows += [
                (*record, 100 + delivery_id, arrived_at)
                for record in redelivered[delivery_id % 4 :]
            ]
    return rows


def _generate_quality_reports(rng: random.Random) -> list[str]:
    metadata = {
        "suite_name": "s",
        "table": "t",
        "database": "d",
        "timestamp": "2023-03-12 02:30:00",
    }
    valid_report = {**metadata, "total_rows": 3, "validations": []}
    overrides = [
        {},
        {"status": "EMPTY_TABLE", "nota": {"deep": [1]}},
        {"table": 5},
        {"database": None},
        {"total_rows": "3"},
        {"total_rows": 3.5},
        {"validations": {}},
        {"timestamp": "2023-02-30 00:00:00"},
        {"timestamp": "2023-02-03T00:00:00"},
        {
            "validations": [
                {},
                {"expectation": "e", "null_percentage": 1, "null_count": 2},
            ]
        },
    ]
    for _ in range(120):
        timestamp = datetime(2023, 1, 1) + timedelta(hours=7 * rng.randrange(60))
        validations = [
            {"expectation": name, "success": rng.random() < 0.4} for name in "ab"
        ]
        overrides.append(
            {
                "timestamp": str(timestamp),
                "validations": validations[: rng.randint(1, 2)],
            }
        )
    valid_json = json.dumps(valid_report)
    malformed = [
        "",
        "null",
        valid_json[:-1],
        f"[{valid_json}]",
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        valid_json * 2,
    ]
    malformed += [
        f"{valid_json}]}}",
        valid_json.replace('"', "'"),
        f'{valid_json[:-1]}, "status": [1 2]}}',
    ]
    edge_cases = [f'{valid_json[:-1]}, "nota": 1, "nota": 2}}', *malformed]
    return [
        json.dumps(valid_report | override, indent=2) + "\n" for override in overrides
    ] + edge_cases


def _generate_metric_points(rng: random.Random) -> list[tuple]:
    names = ["NullPercentage", "Failed", "Failed", "elapsedTime", "bytesRead", "failed"]
    values = [0.0, 1.0, 1.0, -1.0, 5.0, 9.0, None, float("nan"), float("-inf")]
    points = [
        (
            n,
            rng.choice(names),
            rng.choice(["a", "b", "", None]),
            datetime(2023, 3, 12, 1, 30) + timedelta(seconds=150 * rng.randrange(40)),
            rng.choice(values),
            rng.choice(ARRIVAL_TIMESTAMPS),
        )
        for n in range(600)
    ]
    return points + points[::5]


def _build_rules() -> list[tuple]:
    rule_types = ("not_null", "not_blank", "range", "date_format", "date_real", "Range")
    bounds = ((0.0, 50.0), (None, 5.0), (5.0, None))
    return [
        *(
            ("clima_diario", "fecha", rule_type, None, None, 20.0)
            for rule_type in rule_types
        ),
        *(("rinde_lotes", "rinde", "range", low, high, None) for low, high in bounds),
        ("rinde_lotes", "entrega_id", "not_null", None, None, None),
        ("rinde_lotes", "RINDE", "not_null", None, None, None),
        ("suelo", "lote_id", "not_null", None, None, None),
    ]
