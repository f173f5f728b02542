"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.operators import joins
from tabforest.operators.model import FullModel
from tabforest.sources import storage
from tabforest.sources.catalog import ModelCatalog
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose time-zone-dependent day and month calculations.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(base_dir, scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return made_up.write_tables(odd_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory) -> str:
    """Create a data directory in which all tables except the model tables are empty."""
    tables = dict.fromkeys(odd_tables, []) | made_up.make_model_tables()
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model(spark, odd_dir) -> FullModel:
    """Load the current model from the synthetic edge-case tables."""
    return ModelCatalog(spark, odd_dir).current_model()


@pytest.fixture(scope="module")
def start_ahead(request) -> Iterator[Callable]:
    """Yield a function that submits ``job(name)`` per ``name`` in the module's selected tests.

    Small Spark jobs spend most of their time waiting, so running them concurrently saves minutes.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)

    def submit_jobs(job: Callable[[str], object]) -> dict[str, Future]:
        return {name: pool.submit(job, name) for name in names}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def large_scale_joins(monkeypatch) -> None:
    """Force the join plans used for large tables: no broadcasts, and salted join keys."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


@pytest.fixture
def fitted_partitions(monkeypatch) -> list[list[int]]:
    """Record the row count of each input partition for every MLlib regressor fit."""
    partition_sizes = []
    original_fit = JavaEstimator.fit

    def fit_spy(estimator: JavaEstimator, dataset: DataFrame):
        if estimator.hasParam("labelCol"):
            counts = dataset.groupBy(F.spark_partition_id()).count().collect()
            partition_sizes.append([size for _, size in counts])
        return original_fit(estimator, dataset)

    monkeypatch.setattr(JavaEstimator, "fit", fit_spy)
    return partition_sizes


@pytest.fixture
def crashing(monkeypatch) -> Callable:
    """Return a context manager that injects and expects a failure just before a write commits."""
    original_write_text = storage.write_text

    def fail_on_commit_marker(session: SparkSession, path: str, text: str) -> None:
        if "/_complete/" in path:
            raise InterruptedError("stopped while writing")
        original_write_text(session, path, text)

    def fail_on_rename(*_) -> None:
        raise InterruptedError("stopped while writing")

    @contextmanager
    def simulate_crash() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped while"
        ):
            patch.setattr(storage, "write_text", fail_on_commit_marker)
            patch.setattr(storage, "rename", fail_on_rename)
            yield

    return simulate_crash
