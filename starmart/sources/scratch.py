"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from starmart.parallel import run_concurrently
from starmart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory, which is deleted when the application exits."""
    return f"{_get_scratch_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read the result back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(materialize, df, name) for name, df in tables.items()]
            ),
        )
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


@lru_cache(maxsize=16)
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).create_temporary_folder("starmart")
