"""Default Spark session configuration and shuffle tuning for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from starmart.sources.files import Folder

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even when that adds a shuffle; see `operators.joins`.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skew by compressed partition size, and rows with the same key compress very well. Both sizes
    # are lower bounds: on large inputs, skewed partitions are split into chunks the size of a typical partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    # Feeds take 10x their file size in memory. Estimating from file size alone would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "10",
    # With that estimate, dimensions of a few hundred thousand rows are broadcast, avoiding a fact table shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Parsing strings costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A task that rewrites many partitions sorts its entire input, which must fit in memory once decompressed.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Fact tables are partitioned by day, and partition discovery would launch one task per partition on every read.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Write accepted and quarantined rows concurrently, without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Many jobs parse the same feeds. Omitting the stage ID from class names lets them reuse the generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each Arrow batch sent to a Python worker is copied several times, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every AQE update, even when the UI is not in use.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state is never evicted, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load compiles several hundred stages, and streams compile the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 64 << 20
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LARGE_INPUT_PARTITIONS = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_session_defaults(builder.getOrCreate())


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to an existing session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, *folders: str) -> None:
    """Scale the initial shuffle partition count to the input size in `folders`. AQE coalesces small partitions.

    The count is never decreased. For large inputs, the default advisory partition size is raised too, since it also
    determines the output file size of partitioned tables.
    """
    required_partitions = (
        sum(Folder(spark, folder).size() for folder in folders)
        // _INPUT_BYTES_PER_PARTITION
    )
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)
    if (
        required_partitions >= _LARGE_INPUT_PARTITIONS
        and spark.conf.get(_ADVISORY_PARTITION_SIZE, None)
        == RUNTIME_DEFAULTS[_ADVISORY_PARTITION_SIZE]
    ):
        spark.conf.set(_ADVISORY_PARTITION_SIZE, "128m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
