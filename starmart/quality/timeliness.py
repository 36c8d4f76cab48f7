"""Arrival lag metrics for the transaction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_epoch_day
from starmart.functions.parsing import DATE
from starmart.operators.joins import lookup
from starmart.operators.rows import union_all
from starmart.sources import drops
from starmart.sources.feeds import DELIVERIES, ORDERS

_EVENT_DATE_COLUMNS = {ORDERS: "data_pedido", DELIVERIES: "data_entrega"}


def compute_arrival_lag(file_drops: DataFrame) -> DataFrame:
    """Count order headers and deliveries by the lag in days from event date to the file's UTC arrival date.

    `complete` is the cumulative fraction received within that lag. It shows how long a period must stay open
    for late-arriving data before its totals are stable.
    """
    files = drops.deduplicate_transaction_files(file_drops)
    lines = drops.parse_lines(files)
    event_days = union_all(
        drops.select_valid_lines(lines, feed).select(
            "id_remessa", F.unix_date(DATE.read(column)).alias("day")
        )
        for feed, column in _EVENT_DATE_COLUMNS.items()
    )
    lags = lookup(event_days, files, "id_remessa").select(
        "arquivo", (utc_epoch_day("recebido_em") - F.col("day")).alias("days")
    )
    counts = (
        lags.dropna().groupBy("arquivo", "days").agg(F.count("*").alias("line_count"))
    )
    cumulative_count_sql = "sum(line_count) OVER (PARTITION BY arquivo ORDER BY days)"
    return counts.selectExpr(
        "*",
        f"{cumulative_count_sql} / sum(line_count) OVER (PARTITION BY arquivo) AS complete",
    )
