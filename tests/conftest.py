from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tests.awkward import build_edge_case_tables, write_archive
from tests.support import write_text
from zaranda import build_session
from zaranda.session import session_settings
from zaranda.sources.workspace import unique_name

# Synthetic deliveries. Each has three valid rows, one out of range and one missing a measurement.
LANDED_CSV = {
    "rinde_lotes.csv": """lote_id,campana,rinde,fecha_cosecha
Norte 1,2023,7400,2023-04-02
007,2023,0,2023-04-03
7,2022/23,20000,2023-04-04
Sur,2023,20000.5,2023-04-05
Este,2023,,2023-04-06
""",
    "clima_diario.csv": """lote_id,fecha,temperatura,precipitacion
Norte 1,2023-04-01,18.5,4
Norte 1,2023-04-02,-20,0
007,2022-12-31,50,500
Sur,2023-04-01,61,2
Este,2023-04-01,17,
""",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[2]",
        {
            "spark.driver.memory": "2g",
            # Tests run many short jobs, which do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory) -> str:
    return write_archive(
        str(tmp_path_factory.mktemp("awkward")), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_archive(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def landing(folder) -> str:
    for name, text in LANDED_CSV.items():
        write_text(f"{folder}/landing/{name}", text)
    return f"{folder}/landing"


@pytest.fixture
def database() -> str:
    return unique_name("farm")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))
