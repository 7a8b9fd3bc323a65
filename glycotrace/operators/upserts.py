"""Upserts that merge corrections into a stored table, independent of their arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.values import ColumnOrName
from glycotrace.operators.selection import deduplicate_by_precedence
from glycotrace.storage.scratch import materialize
from glycotrace.storage.table import Table


def upsert_latest(
    table: Table,
    initial: DataFrame,
    updates: DataFrame,
    values: Sequence[str],
    precedence: Sequence[ColumnOrName],
) -> DataFrame:
    """Upsert ``updates`` into ``table``, created from ``initial`` if missing, and return its rows.

    Besides the key and ``values``, an update has the columns that ``precedence`` is built from. The
    table stores them, so an update only overwrites older ones and the upsert is idempotent.
    Columns that exist only in ``initial`` are preserved. ``merge_action`` compares a row with its
    initial values: 'inserted', 'updated' or 'unchanged'.
    """
    key, current_values = table.key, F.struct(*values)
    if not table.exists():
        snapshot = initial.withColumn("initial_values", current_values)
        table.replace(snapshot.unionByName(updates.limit(0), allowMissingColumns=True))

    latest_updates = materialize(deduplicate_by_precedence(updates, key, *precedence))
    preserved_cols = [name for name in initial.columns if name not in updates.columns]
    existing = table.read().select(
        *key,
        *preserved_cols,
        "initial_values",
        F.struct(*precedence).alias("_stored_rank")
    )
    table.append(
        latest_updates.join(
            existing.join(latest_updates, key, "left_semi"), key, "left"
        )
        .filter(
            F.isnull("_stored_rank") | (F.struct(*precedence) > F.col("_stored_rank"))
        )
        .drop("_stored_rank")
    )

    merge_action = (
        F.when(F.isnull("initial_values"), "inserted")
        .when(F.col("initial_values") == current_values, "unchanged")
        .otherwise("updated")
    )
    return table.read().withColumn("merge_action", merge_action)
