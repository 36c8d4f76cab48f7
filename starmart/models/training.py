"""Training data preparation for Spark's iterative ML algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.sources.scratch import materialize

_ROWS_PER_PARTITION = 25_000


def prepare_training_set(df: DataFrame, *key_cols: str) -> DataFrame:
    """Materialize `df`, then repartition and sort it by `key_cols`, which must uniquely identify each row.

    Estimators sample initial points and aggregate gradients per partition. With a deterministic layout, a model
    depends only on its training rows and seed, not on how the input feeds were split or what else they contained.
    """
    materialized_df = materialize(df, "training")
    num_partitions = materialized_df.count() // _ROWS_PER_PARTITION + 1
    return materialized_df.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )
