"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each key maps to the next virtual node clockwise on a hash ring and overflows to later nodes while their shards are
full. The ring is divided into a fixed number of cells (hash buckets). Spark counts the rows per cell, the driver
builds a routing table from those counts, and each row looks up its shard by its rank within its cell.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.frames import unique_column_name, settle, with_lookup

_SHARD_RANGE_TYPE = pa.struct(
    {"upto": pa.int64(), "shard": pa.int32(), "shift": pa.int64()}
)


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring with `2 ** cell_bits` cells and `virtual_nodes` virtual nodes per shard.

    Each shard holds at most `1 + slack` times the mean load, rounded up. With zero slack, loads differ by at most one.
    Adding a shard moves the rows assigned to it, plus some overflow. With zero slack, the rows moved total 1.3 times
    the new shard's size at 24 shards and 4.3 times at 1,024; more slack reduces this.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    cell_bits: int = 16

    def __post_init__(self) -> None:
        if (
            self.shards < 1
            or self.virtual_nodes < 1
            or self.slack < 0
            or not 1 <= self.cell_bits <= 20
        ):
            raise ValueError(
                "A ring needs shards, virtual nodes, no negative slack, and 1 to 20 cell bits"
            )

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def walk(
        self, cells: list[int], counts: list[int]
    ) -> list[list[tuple[int, int, int]]]:
        """Return each cell's shard ranges as (last rank in the range, shard, offset from rank to slot) tuples.

        All rows try their primary node before any row tries the next one, so overflow never displaces a row from
        its primary node.
        """
        nodes = sorted(
            (xxh64_intdigest(f"{shard}/{replica}".encode()), shard)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        )
        capacities = self.capacities(sum(counts))
        loads = [0] * self.shards
        shard_ranges: list[list[tuple[int, int, int]]] = [[] for _ in cells]
        primary_nodes = (
            bisect_left(nodes, (cell << 64 - self.cell_bits,)) for cell in cells
        )
        pending = deque(
            (cell_index, 0, node) for cell_index, node in enumerate(primary_nodes)
        )
        while pending:
            cell_index, n_assigned, node = pending.popleft()
            shard = nodes[node % len(nodes)][1]
            if range_size := min(
                counts[cell_index] - n_assigned, capacities[shard] - loads[shard]
            ):
                shard_ranges[cell_index].append(
                    (n_assigned + range_size, shard, loads[shard] - n_assigned - 1)
                )
                loads[shard] += range_size
            if n_assigned + range_size < counts[cell_index]:
                pending.append((cell_index, n_assigned + range_size, node + 1))
        return shard_ranges


def assign_shards(
    df: DataFrame, ring: Ring, key: str = "doc_id", lane_rows: int = 100_000
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Only `key` determines a row's position on the ring, so other columns may have any type or size. Null is treated
    as an ordinary key. Rows with the same key start at the same node and overflow like any others, ordered by a hash
    of their contents; duplicate rows each get their own slot. To handle skew, a cell with more than `lane_rows` rows
    and far more than the average cell is salted into several lanes (sub-partitions) that are ranked separately.

    Existing `shard` and `slot` columns are replaced, and empty input produces an empty result. `df` is evaluated
    twice and must return the same rows each time.
    """
    cell_col, lane_col, rank_col = (
        unique_column_name(df, name) for name in ("cell", "lane", "rank")
    )
    bucketed = df.withColumns(
        {
            cell_col: F.shiftrightunsigned(F.xxhash64(key), 64 - ring.cell_bits),
            lane_col: F.lit(0),
        }
    )
    counts = _count_by_cell_and_lane(bucketed, cell_col, lane_col)
    cell_sizes = dict(zip(counts[cell_col].to_pylist(), counts["count"].to_pylist()))
    skew_threshold = max(lane_rows, 4 * sum(cell_sizes.values()) >> ring.cell_bits)
    if lanes_by_cell := {
        cell: math.ceil(size / skew_threshold)
        for cell, size in cell_sizes.items()
        if size > skew_threshold
    }:
        bucketed = _in_lanes(bucketed, cell_col, lane_col, lanes_by_cell)
        counts = _count_by_cell_and_lane(bucketed, cell_col, lane_col)

    shard_ranges = pa.array(
        ring.walk(counts[cell_col].to_pylist(), counts["count"].to_pylist()),
        pa.list_(_SHARD_RANGE_TYPE),
    )
    routes = df.sparkSession.createDataFrame(
        pa.table(
            {"cell": counts[cell_col], "lane": counts[lane_col], "stops": shard_ranges}
        )
    )
    hashed = bucketed.withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
    ranked = hashed.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(cell_col, lane_col).orderBy(key, rank_col)
        ),
    )

    def resolve_shard_and_slot(route):
        shard_range = F.filter(
            route["stops"], lambda candidate: candidate["upto"] >= F.col(rank_col)
        )[0]
        return F.struct(
            shard_range["shard"].alias("shard"),
            (shard_range["shift"] + F.col(rank_col)).alias("slot"),
        )

    # Safe to broadcast: for any input, `skew_threshold` limits the routing table to 1.5 rows per ring cell.
    join_keys = {"cell": F.col(cell_col), "lane": F.col(lane_col)}
    return with_lookup(
        ranked, join_keys, F.broadcast(routes), resolve_shard_and_slot
    ).drop(cell_col, lane_col, rank_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows as Parquet to the new directory `path`, partitioned by shard and sorted by slot within each file."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _count_by_cell_and_lane(df: DataFrame, cell_col: str, lane_col: str) -> pa.Table:
    return (
        df.groupBy(cell_col, lane_col)
        .count()
        .toArrow()
        .sort_by([(cell_col, "ascending"), (lane_col, "ascending")])
    )


def _in_lanes(
    df: DataFrame, cell_col: str, lane_col: str, lanes_by_cell: dict[int, int]
) -> DataFrame:
    """Salt the rows of hot cells to spread them across lanes.

    Only their position distinguishes duplicate rows, so the salt is nondeterministic and must be materialized.
    """
    is_hot = F.col(cell_col).isin(list(lanes_by_cell))
    n_lanes = F.map_from_arrays(
        F.lit(list(lanes_by_cell)).cast("array<long>"),
        F.lit(list(lanes_by_cell.values())),
    )[F.col(cell_col)]
    salted = df.filter(is_hot).withColumn(
        lane_col, F.pmod(F.hash(F.monotonically_increasing_id()), n_lanes)
    )
    return df.filter(~is_hot).union(settle(salted, "lanes"))
