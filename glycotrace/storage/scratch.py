"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from glycotrace.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OBSERVATION_SECONDS = 10.0
# Parquet v2 delta-encodes timestamps and counters, which is very compact for sensor samples.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

Result = TypeVar("Result")

_scope_folder: ContextVar[str | None] = ContextVar("scratch folder", default=None)
_metric_getters: WeakKeyDictionary[DataFrame, Callable[[], dict]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This library's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder that lasts as
    long as this process.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = f"file:{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/glycotrace"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="glycotrace-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, inside the active ``scratch_scope`` if there is one."""
    scratch_dir = _scope_folder.get() or f"{shared_folder(spark)}/scratch"
    return f"{scratch_dir}/rows-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``rows`` once and return them as a Parquet scan with a known size and no lineage.

    Size metrics and any ``aggregates`` are observed during the write; see ``get_observed_metrics``.
    """
    spark = rows.sparkSession
    schema = rows.schema
    observation = Observation()
    text_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    length_terms = "".join(
        f" + nvl(octet_length(`{name.replace('`', '``')}`), 0)" for name in text_columns
    )
    size_exprs = map(
        F.expr,
        ["count(*) AS n_rows", f"coalesce(sum(0L{length_terms}), 0) AS text_bytes"],
    )
    metric_exprs = [
        *size_exprs,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ]
    path = new_scratch_path(spark)
    reader = spark.read.schema(schema)
    rows.observe(observation, *metric_exprs).write.options(**PARQUET_OPTIONS).parquet(
        path
    )

    def get_metrics() -> dict:
        # Observations arrive as listener events, which an overloaded driver may drop.
        # On timeout, recompute the metrics from the written files.
        metrics = {}
        fetch_thread = threading.Thread(
            target=lambda: metrics.update(observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(OBSERVATION_SECONDS)
        return metrics or reader.parquet(path).agg(*metric_exprs).first().asDict()

    materialized_df = reader.parquet(path)
    _metric_getters[materialized_df] = cache(get_metrics)
    return materialized_df


def get_observed_metrics(df: DataFrame) -> dict:
    """Return ``n_rows``, ``text_bytes`` and any custom aggregates observed by ``materialize``.

    This normally runs no Spark job. Returns an empty dict if ``df`` is not from ``materialize``.
    """
    return _metric_getters[df]() if df in _metric_getters else {}


def count_rows(rows: DataFrame) -> int:
    """Return the row count, reusing the count observed by ``materialize`` when available."""
    return (
        get_observed_metrics(rows)["n_rows"]
        if rows in _metric_getters
        else rows.count()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a temporary directory that is deleted on exit.

    DataFrames built in this scope must be written or collected before it exits. Output tables are
    not affected.
    """
    with files.temporary_folder(
        spark, f"{shared_folder(spark)}/scratch/scope"
    ) as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so low-parallelism steps do not leave executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def run_once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``step`` across threads: the first caller runs it and others wait for the result."""
    lock, cached_step = threading.Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result
