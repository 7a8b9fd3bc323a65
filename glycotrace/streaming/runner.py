"""Streaming query runner and table update helpers shared by the streaming jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.plans.study import Study
from glycotrace.sources.tables import stream_table
from glycotrace.storage import files
from glycotrace.storage.scratch import scratch_scope
from glycotrace.storage.table import Table

_BEFORE_FIRST_BATCH = -1


class StreamJob(Study):
    """A study that stores its outputs and streaming checkpoint in a folder named after the job."""

    def __init__(
        self, study: Study, name: str, files_per_batch: int | None, interval: str | None
    ):
        super().__init__(study.spark, study.data_dir, f"{study.output_dir}/{name}")
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def arriving(self, table_name: str) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, table_name, self._files_per_batch
        )

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        checkpoint_dir = f"{self.output_dir}/checkpoint"
        query = (
            stream.writeStream.foreachBatch(process_with_cleanup)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.glob(self.spark, f"{checkpoint_dir}/commits/[0-9]*"):
            # No batch has been committed, so process an empty one to initialise the table schemas.
            process_with_cleanup(
                self.spark.createDataFrame([], stream.schema), _BEFORE_FIRST_BATCH
            )


def merge_partial_aggregates(
    table: Table,
    df: DataFrame,
    batch_id: int,
    agg_functions: Mapping[str, str] | None = None,
) -> None:
    """Merge a batch's partial aggregates into ``table`` using ``agg_functions`` (default: sum)."""
    agg_exprs = [
        F.expr(f"{(agg_functions or {}).get(name, 'sum')}({name}) AS {name}")
        for name in df.columns
        if name not in table.key
    ]
    table.merge(
        df,
        lambda combined_df: combined_df.groupBy(*table.key).agg(*agg_exprs),
        batch_id,
    )
