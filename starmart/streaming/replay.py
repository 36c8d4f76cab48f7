"""Utilities to read a feed as a stream and replay stored tables through a streaming job."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.parallel import run_concurrently
from starmart.sources.feeds import SCHEMAS
from starmart.sources.files import Folder
from starmart.sources.raw import Tables
from starmart.sources.scratch import new_scratch_path


def read_stream(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `folder`, using the declared schema of `table`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class StreamReplay:
    """Replays stored tables as streams, for a backfill or to test a job's checkpoint recovery.

    Rows are split round-robin, unchanged, into `num_batches` batches. Adjacent rows go to different batches, so a job
    receives them heavily out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        table_names: Iterable[str],
        num_batches: int = 3,
    ) -> None:
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._batches = num_batches
        self.streams = {
            name: read_stream(
                spark, name, self._folder.create_folder(f"arrived/{name}")
            )
            for name in table_names
        }
        run_concurrently(
            spark, [partial(self._deal, name, tables[name]) for name in self.streams]
        )

    def through(self, writer: DataStreamWriter) -> None:
        """Run every batch through a writer built on `streams`, restarting it from its checkpoint between batches."""
        for batch_id in range(self._batches):
            self._deliver(batch_id)
            writer.trigger(availableNow=True).start().awaitTermination()

    def _deal(self, name: str, df: DataFrame) -> None:
        batch_expr = f"pmod(monotonically_increasing_id(), {self._batches}) AS batch"
        df.selectExpr("*", batch_expr).write.parquet(
            f"{self._folder.path}/pending/{name}", partitionBy="batch"
        )
        if not self._folder.list(f"pending/{name}"):
            # Write one batch even for an empty table, so that the job still publishes its tables.
            df.write.parquet(f"{self._folder.path}/pending/{name}/batch=0")

    def _deliver(self, batch_id: int) -> None:
        for name in self.streams:
            if self._folder.exists(f"pending/{name}/batch={batch_id}"):
                self._folder.move(
                    f"pending/{name}/batch={batch_id}", f"arrived/{name}/{batch_id}"
                )
