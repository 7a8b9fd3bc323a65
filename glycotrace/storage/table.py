"""Versioned Parquet output tables with atomic commits and idempotent writes.

Every write goes to a new ``commit=...`` folder and is committed only once its manifest exists, so an
interrupted write is invisible and nothing is ever overwritten or deleted. A commit is either a
*full* snapshot or a *delta* on top of earlier commits. Consecutive deltas are compacted into one
delta of the next level, so a row is rewritten once per level and a read opens few commits per level.
"""

import json
import operator
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glycotrace.storage import files
from glycotrace.storage.scratch import PARQUET_OPTIONS, materialize

DELTAS_PER_MERGE = 32
# Maximum number of distinct leading key values to push down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 1000

_MANIFEST = "_manifest.json"
_COMMIT = "commit"
_DELETED = "_deleted"
_FULL, _DELTA = "full", "delta"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str

    @property
    def level(self) -> int:
        return int(self.kind.removeprefix(_DELTA) or 0)


class Table:
    """A versioned table at ``path``. With a ``key``, writes are upserts on that key.

    Write methods that take a ``version`` skip the write if that version is already committed, so
    passing a stream's batch id makes replays idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.partition_by = list(partition_by)
        # The writer caches the commit list so a long-running stream avoids repeated file listings.
        self._own_commits: list[_Commit] = []

    def versions(self) -> list[int]:
        return sorted({commit.version for commit in self._commits()})

    def exists(self) -> bool:
        return bool(self._commits())

    def label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        commits = self._commits()
        return self._manifest(commits[-1])["label"] if commits else None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        base, deltas = self._live_commits()
        if not base and not deltas:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        manifest = self._manifest((base + deltas)[-1])
        key = manifest["key"]
        if not key or not deltas:
            return self._scan(base + deltas, manifest).drop(_COMMIT, _DELETED)
        current_df = self._newest_rows(deltas, manifest).filter(F.isnull(_DELETED))
        if base:
            changed_keys = self._scan(deltas, manifest).select(*key).distinct()
            unchanged_df = self._scan(base, manifest).join(
                changed_keys, key, "left_anti"
            )
            current_df = current_df.unionByName(unchanged_df)
        return current_df.drop(_COMMIT, _DELETED)

    def read_version(self, version: int) -> DataFrame:
        """Return only the rows written by ``version``."""
        commit = next(commit for commit in self._commits() if commit.version == version)
        rows = self._scan([commit], self._manifest(commit))
        if commit.kind == _DELTA:
            rows = rows.filter(F.isnull(_DELETED))
        return rows.drop(_COMMIT, _DELETED)

    def read_within(self, scope: DataFrame) -> DataFrame:
        """Return the current rows, semi-joined with ``scope`` on all of its columns."""
        rows = self.read()
        if len(self.versions()) > 1:
            rows = rows.filter(_bounds(scope))
        return rows.join(scope, scope.columns, "left_semi").select(*rows.columns)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        version = self._next_version()
        self._write(rows, version, _FULL, label)
        return self.read_version(version)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows``, replacing stored rows with the same key, and return the written rows."""
        version = self._next_version() if version is None else version
        if version not in self.versions():
            self._write(rows, version, _DELTA)
            self._merge_deltas(version)
        return self.read_version(version)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` (one per key) and return the merged rows for those keys.

        ``combine`` reduces the union of the new and matching stored rows to one row per key.
        """
        if self.exists():
            rows = materialize(rows)
            rows = combine(rows.unionByName(self.read_within(rows.select(*self.key))))
        return self.append(rows, version)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Like ``append``, but also delete any of ``keys`` that have no match in ``rows``."""
        tombstones = keys.select(*self.key).withColumn(_DELETED, F.lit(True))
        self.append(rows.unionByName(tombstones, allowMissingColumns=True), version)

    def _newest_rows(self, deltas: Sequence[_Commit], manifest: dict) -> DataFrame:
        rows = self._scan(deltas, manifest)
        key = manifest["key"]
        if not key or len(deltas) == 1:
            return rows
        latest_commits = rows.groupBy(*key).agg(F.max(_COMMIT).alias(_COMMIT))
        return rows.join(latest_commits, [*key, _COMMIT], "left_semi").select(
            *rows.columns
        )

    def _merge_deltas(self, version: int) -> None:
        deltas = self._live_commits()[1]
        level_deltas = [commit for commit in deltas if commit.level == deltas[-1].level]
        if len(level_deltas) >= DELTAS_PER_MERGE:
            rows = self._newest_rows(
                level_deltas, self._manifest(level_deltas[-1])
            ).drop(_COMMIT)
            # Sorting enables file skipping on read; the hash spreads a skewed key across tasks.
            rows = rows.sort(*self.key, F.xxhash64(*rows.columns))
            self._write(rows, version, f"{_DELTA}{level_deltas[-1].level + 1:02d}")
            self._merge_deltas(version)

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _commits(self) -> list[_Commit]:
        if self._own_commits:
            return self._own_commits
        commits = []
        for manifest_path in files.glob(
            self.spark, f"{self.path}/{_COMMIT}=*/{_MANIFEST}"
        ):
            folder_name = manifest_path.split("/")[-2]
            version, kind, _ = folder_name.removeprefix(f"{_COMMIT}=").rsplit("-", 2)
            commits.append(_Commit(int(version), kind, f"{self.path}/{folder_name}"))
        return commits

    def _live_commits(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest full snapshot, if any, and the active deltas after it."""
        base, deltas = [], []
        for commit in self._commits():
            if commit.kind == _FULL:
                base, deltas = [commit], []
            else:
                deltas = [
                    *(delta for delta in deltas if delta.level >= commit.level),
                    commit,
                ]
        return base, deltas

    def _manifest(self, commit: _Commit) -> dict:
        return json.loads(files.read_text(self.spark, f"{commit.folder}/{_MANIFEST}"))

    def _scan(self, commits: Sequence[_Commit], manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        schema = schema.add(_DELETED, "boolean").add(_COMMIT, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.folder for commit in commits)).select(
            *schema.names
        )

    def _write(
        self, rows: DataFrame, version: int, kind: str, label: str | None = None
    ) -> None:
        folder = f"{self.path}/{_COMMIT}={version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.options(**PARQUET_OPTIONS).parquet(
            folder, partitionBy=self.partition_by or None
        )
        schema = StructType([field for field in rows.schema if field.name != _DELETED])
        manifest = {"schema": schema.jsonValue(), "key": self.key, "label": label}
        previous_commits, self._own_commits = self._commits(), []
        files.write_text(self.spark, f"{folder}/{_MANIFEST}", json.dumps(manifest))
        self._own_commits = sorted([*previous_commits, _Commit(version, kind, folder)])


def _bounds(scope: DataFrame) -> Column:
    """Build a pushdown predicate that covers every row of ``scope`` and skips unrelated data."""
    # Collect the bounds as strings, because Python would apply a time zone to wall-clock times.
    bounds_df = scope.selectExpr(
        *(f"(string(min({c})), string(max({c})))" for c in scope.columns)
    )
    conditions = [
        F.col(name).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
        for (name, dtype), (low, high) in zip(scope.dtypes, bounds_df.first())
    ]
    leading_col = scope.columns[0]
    values = [
        row[0]
        for row in scope.select(leading_col).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) <= MAX_PUSHDOWN_KEYS:
        conditions.append(F.col(leading_col).isin(values))
    return reduce(operator.and_, conditions)
