from __future__ import annotations

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from starmart.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    add_extra_columns,
)
from tests.support import rows


def count_rows_per_shard(assigned_df):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    shard_slots = rows(assigned_df, "shard", "slot")
    loads = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


def test_overflow_moves_to_next_shard_with_capacity():
    [allocations] = Ring(3, virtual_nodes=1).walk([0], [7])
    assert sorted(shard for _, shard, _ in allocations) == [0, 1, 2]
    assert sorted(last_rank + offset + 1 for last_rank, _, offset in allocations) == [
        2,
        2,
        3,
    ]


def test_shards_and_slots_match_row_by_row_ring_traversal(spark):
    nodes = sorted(
        (xxh64_intdigest(f"{shard}/{n}".encode()), shard)
        for shard in range(7)
        for n in range(3)
    )
    cells = sorted(
        (xxh64_intdigest(key.to_bytes(8, "little"), 42) >> 58 << 58, key)
        for key in range(1000)
    )
    queue = [
        (key, sum(position < cell for position, _ in nodes)) for cell, key in cells
    ]
    loads, expected = Counter(), []
    for key, node in queue:
        _, shard = nodes[node % len(nodes)]
        if loads[shard] < 1000 // 7 + (shard < 1000 % 7):
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            queue.append((key, node + 1))
    assert rows(
        assign_shards(spark.range(1000), Ring(7, virtual_nodes=3, cell_bits=6), "id")
    ) == sorted(expected)


def test_shard_loads_differ_by_at_most_one_with_skewed_key(table):
    documents = (
        [(n, "text") for n in range(600)]
        + [(7, "same")] * 300
        + [(None, str(n)) for n in range(90)]
    )
    documents += [(1000, None), (1001, ""), (1002, "long " * 200_000)]
    assigned_df = assign_shards(
        add_extra_columns(table(DOCUMENT_SCHEMA, documents), "shard"),
        Ring(24),
        lane_rows=40,
    )
    assert set(count_rows_per_shard(assigned_df).values()) == {41, 42}
    assert rows(assigned_df, "doc_id", "text") == sort_rows(documents)
    assert preserves_extra_columns(assigned_df)


@pytest.mark.parametrize(
    ("slack", "most_load", "most_moved"), [(0, 834, 0.075), (0.1, 917, 0.055)]
)
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_load, most_moved):
    docs_df = spark.range(20_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(docs_df, Ring(num_shards, slack=slack)) for num_shards in (24, 25)
    )
    assert max(count_rows_per_shard(before_df).values()) <= most_load
    moved = set(rows(after_df, "doc_id", "shard")) - set(
        rows(before_df, "doc_id", "shard")
    )
    assert 0.03 < len(moved) / 20_000 < most_moved


def test_written_shards_round_trip_regardless_of_input_partitioning(
    spark, table, tmp_path
):
    docs_df = table(DOCUMENT_SCHEMA, [(n % 50, str(n)) for n in range(200)])
    write_shards(
        assign_shards(docs_df.repartition(7), Ring(5)), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text", "shard", "slot") == rows(
        assign_shards(docs_df, Ring(5))
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(table, count):
    assert (
        list(
            count_rows_per_shard(
                assign_shards(table(DOCUMENT_SCHEMA, [(1, "a")] * count), Ring(24))
            ).values()
        )
        == [1] * count
    )
