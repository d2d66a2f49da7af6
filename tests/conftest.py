"""Shared fixtures for the Spark session, datasets, size threshold overrides and fault injection."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from brokerloom.operators import running, skew
from brokerloom.session import build_session
from brokerloom.sources.files import Folder
from tests.datasets import write_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Use a zone with daylight saving time to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Lower all size thresholds so that small tables exercise the code paths for large and skewed data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(running, "SAMPLES_PER_SLICE", 3)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(skew, "FULL_TASK_BYTES", 0)


@pytest.fixture
def crash_at() -> Callable[[str], AbstractContextManager]:
    """Inject a failure just before a block commits to the table or log at a path, and assert that it raises."""
    original_write_text = Folder.write_text

    @contextmanager
    def inject_crash(path_suffix: str) -> Iterator[None]:
        def write_or_crash(folder: Folder, name: str, text: str) -> None:
            if folder.path.removesuffix("/_loads").endswith(path_suffix):
                raise OSError("planted crash")
            original_write_text(folder, name, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="planted crash"
        ):
            patch.setattr(Folder, "write_text", write_or_crash)
            yield

    return inject_crash
