"""Jobs that span both star schemas. They run on a directory of Parquet tables and publish to scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.rows import union_all
from starmart.parallel import run_concurrently
from starmart.sources.feeds import FILE_DROPS
from starmart.sources.metastore import open_catalog_tables
from starmart.sources.raw import Tables, open_query_input
from starmart.sources.scratch import materialize
from starmart.sources.store import TableStore

# Separate from `dw` and `presentation`, so a trial run never repoints their tables to scratch storage.
WAREHOUSE_DATABASE = "dw_rehearsal"
PRESENTATION_DATABASE = "presentation_rehearsal"


def _collect_metrics_by_run(
    spark: SparkSession,
    database: str,
    runs: Mapping[str, Callable[[TableStore], object]],
    report: Callable[[Tables], DataFrame],
) -> DataFrame:
    store = TableStore.temporary(spark, database)
    store.register(database)
    run_metrics = []
    for run_name, run in runs.items():
        run(store)
        metrics_df = report(open_catalog_tables(spark, database))
        run_metrics.append(
            materialize(metrics_df.selectExpr(f"'{run_name}' AS run", "*"), "figures")
        )
    return union_all(run_metrics)
