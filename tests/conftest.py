"""Shared fixtures for the Spark session and input data directories."""

import contextlib
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablescout.session import build_session
from tablescout.sources.tables import DECLARED_SCHEMAS
from tests import awkward_tables
from tests.support import get_executed_plan, collect_sorted_rows, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Checksum files would double the cost of every small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start Spark outside the repository so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so that small inputs span several partitions, as large ones do."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of the DataFrames ``written`` and ``checkpointed`` during a test."""
    captured = SimpleNamespace(written=[], checkpointed=[])
    df_class = type(spark.range(0))

    def with_plan_capture(action, plan_log):
        return lambda df: plan_log.append(get_executed_plan(df)) or action(df)

    monkeypatch.setattr(
        df_class,
        "write",
        property(with_plan_capture(df_class.write.fget, captured.written)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        with_plan_capture(df_class.checkpoint, captured.checkpointed),
    )
    return captured


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder)
    return str(folder)


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a function that runs a named query on input tables given as rows. Tables start out empty."""
    for name, schema in DECLARED_SCHEMAS.items():
        write_parquet(tmp_path / f"{name}.parquet", [], schema)

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", rows, DECLARED_SCHEMAS[name])
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query
