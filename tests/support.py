"""Test helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache, cached_property
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.sources.tables import SCHEMAS
from glycotrace.sql import build_statement
from glycotrace.storage.scratch import session_settings
from glycotrace.storage.table import Table
from tests import brute_force

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str, day: str = "2021-03-14") -> datetime:
    """Build a timestamp. The default day has a 02:00-03:00 DST gap in the session time zone."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def readings(*values: tuple[str, object], subject: int = 1) -> list[tuple]:
    """Build ``glucose_export`` rows from (time of day, value) pairs."""
    return [
        (subject, i, at(time_of_day), "EGV", str(value))
        for i, (time_of_day, value) in enumerate(values)
    ]


def food_log_row(
    row_no: int,
    time_of_day: str | None,
    food: str | None = None,
    carb: float | None = None,
):
    """Build a ``food_log`` row for subject 1."""
    return (
        1,
        row_no,
        None,
        None,
        time_of_day and at(time_of_day),
        None,
        None,
        None,
        None,
        food,
        None,
        carb,
    )


def create_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    columns = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl), schema_ddl)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write the study tables as Parquet. Short rows are null-padded; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def sample_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


class StudyData:
    """A directory of study tables, with expected results from running reference SQL in DuckDB."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.dir}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    @cached_property
    def filtered_axes(self) -> list[dict]:
        return brute_force.filtered_axes(
            self.rows("wrist_acc"), brute_force.butterworth
        )

    @cache
    def expected(self, name: str) -> list[dict]:
        sql = build_statement(name)
        if "activity_magnitude" in sql:
            activity = pa.Table.from_pylist(
                brute_force.compute_magnitudes(self.filtered_axes)
            )
            self.database.register("activity_magnitude", activity)
        result = self.database.sql(sql)
        column_names = result.columns
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def records(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_rows(rows: Iterable[dict], key: str | Sequence[str], *order_by: str) -> dict:
    keys = [key] if isinstance(key, str) else key
    sorted_rows = sorted(rows, key=itemgetter(*keys, *order_by))
    return {
        group_key: list(group)
        for group_key, group in groupby(sorted_rows, itemgetter(*keys))
    }


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    row_counts = [
        row[1]
        for row in partition_df.groupBy("task")
        .agg(F.count("*"), F.max("row"))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def collect_shuffle_writes(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return the column names and size in bytes of each shuffle write."""

    def iter_shuffles(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "dataSize"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    df.collect()
    return list(iter_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


def assert_rows_equal(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    rel_tol: float = 1e-9,
    abs_tol: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within the given tolerances."""

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in sort_columns]

    def is_close(a, b) -> bool:
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(map(is_close, a, b))
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
                or a != a
                and b != b
            )
        return a == b

    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    column_types = {name: {type(row[name]) for row in actual} for name in actual[0]}
    sort_columns = sorted(
        (n for n in column_types if list not in column_types[n]),
        key=lambda n: float in column_types[n],
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            mismatched_columns = [
                name
                for name in actual_row
                if not is_close(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def session_setting(spark: SparkSession, key: str, value: str):
    return session_settings(spark, {key: value})


@contextmanager
def stop_before_write(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table_name``, fail the next, and assert that the job raises."""
    original_write, attempts = Table._write, count()

    def failing_write(table, *args, **kwargs):
        if Path(table.path).name == table_name and next(attempts) == after:
            raise RuntimeError("stopped by the test")
        original_write(table, *args, **kwargs)

    with patch.object(Table, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
