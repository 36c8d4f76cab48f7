from __future__ import annotations

from pyspark.sql import functions as F

from starmart.models.training import prepare_training_set
from tests.support import rows


def test_training_set_partitioning_and_order_are_independent_of_input_partitioning(
    spark,
):
    def get_partition_checksums(num_partitions):
        training_df = prepare_training_set(
            spark.range(0, 510_000, 1, num_partitions), "id"
        ).withColumn("part", F.spark_partition_id())
        training_df = training_df.withColumn("place", F.monotonically_increasing_id())
        return rows(
            training_df.groupBy("part").agg(F.expr("bit_xor(xxhash64(id, place))"))
        )

    baseline_checksums = get_partition_checksums(1)
    assert len(
        baseline_checksums
    ) == 21 and baseline_checksums == get_partition_checksums(13)
