import io
import itertools
import os
import re
import threading
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from rungwise.sources.files import Folder
from tests.damaging import write_corrupted_archive


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone and no recommended settings, as results must not depend on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The suite runs the same plans on many inputs; these two settings let Spark compile each plan only once.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def damaged_archive(data_root, tmp_path_factory) -> str:
    target = tmp_path_factory.mktemp("damaged")
    write_corrupted_archive(data_root / "sf0.01", target)
    return str(target)


@pytest.fixture(params=["ordinary", "damaged"])
def archive(request, data_root) -> str:
    """Parametrize a test over the medium-sized archive and a corrupted copy of it."""
    return (
        request.getfixturevalue("damaged_archive")
        if request.param == "damaged"
        else str(data_root / "sf0.01")
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the columns and partitioning of every shuffle in the query plans of Parquet writes."""
    original_write = DataFrameWriter.parquet
    exchanges = []
    stdout_lock = threading.Lock()

    def recording_write(writer, *args, **kwargs):
        with stdout_lock, redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        exchanges.extend(re.findall(r"\(\d+\) Exchange\n(.*\n.*)", plan.getvalue()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return exchanges


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a crash by making a job fail just before its n-th commit."""

    def inject_failure(commit_number: int) -> None:
        original_publish = Folder.publish_text
        attempts = itertools.count(1)

        def failing_publish(*args, **kwargs):
            if next(attempts) == commit_number:
                raise InterruptedError("stopped on purpose")
            original_publish(*args, **kwargs)

        monkeypatch.setattr(Folder, "publish_text", failing_publish)

    return inject_failure
