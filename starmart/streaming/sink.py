"""`foreachBatch` sinks that write a stream to a `TableStore`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.rows import create_literal_df
from starmart.sources.scratch import new_scratch_path
from starmart.sources.store import DraftRelease, TableStore
from starmart.streaming.live import LiveTable


def publish_each_batch(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[DraftRelease, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that applies each batch to a draft and publishes it. The caller sets a trigger and starts it.

    The checkpoint is saved in the store under `job_name`, so restarting the same writer resumes it. A batch that
    was published just before a crash is redelivered, so `apply_batch` must be idempotent.
    """

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        apply_batch(draft, batch_df)
        draft.publish()

    return _build_batch_writer(stream, store, job_name, publish)


def publish_each_batch_once(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[DraftRelease, DataFrame], object],
) -> DataStreamWriter:
    """Exactly-once `publish_each_batch` for a non-idempotent `apply_batch`. Each release records its batch id."""
    marker_table = f"last_batch_{job_name}"

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        # Even a redelivered batch must be computed, or Spark would not commit its state.
        materialized_df = materialize_batch(batch_df, store)
        if (
            marker_table not in store
            or store[marker_table].first().batch_id != batch_id
        ):
            draft = store.draft()
            apply_batch(draft, materialized_df)
            draft.replace(
                marker_table,
                create_literal_df(store.spark, {"batch_id": "bigint"}, [[batch_id]]),
            )
            draft.publish()

    return _build_batch_writer(stream, store, job_name, publish)


def build_aggregate_upsert_writer(
    aggregate_df: DataFrame, store: TableStore, table: LiveTable
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into `table`.

    Each batch contains the complete new value for every changed key, so only those keys are written and the write
    is idempotent.
    """
    return publish_each_batch(aggregate_df, store, table.name, table.record)


def materialize_batch(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Compute a batch once and read it back in the store's session.

    Adaptive query execution is disabled in a stateful stream's own session, so joins there could not split a skewed key.
    """
    path = new_scratch_path(store.spark, "batch")
    batch_df.write.parquet(path)
    return store.spark.read.schema(batch_df.schema).parquet(path)


def _build_batch_writer(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    publish: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    checkpoint_path = f"{store.folder.path}/_progress/{job_name}"
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
