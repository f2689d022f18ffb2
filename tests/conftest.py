from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from kitwatch import Study
from kitwatch.plans import discover_queries
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.runtime import session_builder
from kitwatch.schemas import INPUT_TABLES
from tests import awkward_study, worked_study
from tests.support import create_df, write_study

# Differs from both UTC and the study's time zone, to expose results that depend on the session's.
_SESSION_ZONE = "America/Los_Angeles"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[8]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", _SESSION_ZONE)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder with the tables")
    return Path(os.environ["TEST_DATA_DIR"])


class _LazyStudyFolders(dict):
    """Resolves the realistic study's folder only when a test requests it."""

    def __missing__(self, study: str) -> str:
        return {"panel": str(_data_dir() / "sf0.01")}[study]


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the folders of the realistic, edge-case, worked-example and empty studies by name."""
    studies = {
        "awkward": awkward_study.tables(),
        "worked": worked_study.TABLES,
        "empty": {},
    }
    return _LazyStudyFolders(
        {n: write_study(tmp_path_factory.mktemp(n), **studies[n]) for n in studies}
    )


@pytest.fixture(scope="session", autouse=True)
def running(request):
    """Submit the queries of all selected tests parametrized by ``study`` and ``query`` up front.

    On small tables, runtime is dominated by the overhead of many short stages, so the queries run
    concurrently. Yields their futures keyed by (study, query).
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    cases = [
        (params["study"], params["query"])
        for params in test_params
        if "query" in params
    ]
    if not cases:
        yield {}
        return
    spark, folders = map(request.getfixturevalue, ("spark", "folders"))

    def run_query(study: str, query: str):
        return discover_queries()[query](spark, folders[study]).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def make_study(spark, tmp_path):
    """Return a factory that builds a study from lists of rows; omitted tables are empty."""

    def build_study(settings=PANEL_SETTINGS, **tables):
        dfs = {
            n: create_df(spark, schema, tables.get(n, ()))
            for n, schema in INPUT_TABLES.items()
        }
        return Study(
            spark, None, replace(settings, output_root=str(tmp_path / "out")), **dfs
        )

    return build_study
