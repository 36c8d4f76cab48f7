"""Tests for the DataFrame operators against hand-computed and brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from starmart.operators import graphs
from starmart.operators.bands import MAX_BANDS, count_band_violations, lookup_band
from starmart.operators.bloom import KeyFilter
from starmart.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    find_violations,
    get_violating_rows,
)
from starmart.operators.declared import Attribute, Table, key, foreign_key, text
from starmart.operators.history import build_validity_periods
from starmart.operators.itemsets import Baskets
from starmart.operators.joins import left_join_many
from starmart.operators.keys import (
    get_new_members,
    assign_surrogate_keys,
    with_row_keys,
)
from starmart.operators.pairs import generate_pairs_in_groups
from starmart.operators.rows import create_literal_df
from starmart.operators.running import add_running_totals
from starmart.operators.screening import not_null_rules, validate_rows, too_long
from starmart.operators.upsert import upsert, add_upsert_action
from starmart.operators.versions import agreed_versions, get_latest_versions
from starmart.sources.scratch import materialize
from tests.support import get_final_plan, lines, rows, settings

TEAM = Table("team", (key("code", "string", width=2),))
PLAYER = Table(
    "player",
    (
        key("id", "int"),
        text("name", 3, required=True),
        foreign_key("code", TEAM),
        Attribute("goals", "int", default="0"),
    ),
)


def test_literal_df_preserves_special_characters_and_types(spark):
    types = {"text": "string", "n": "bigint"}
    assert rows(create_literal_df(spark, types, [("d'água \\ {x} :y", None)])) == [
        ("d'água \\ {x} :y", None)
    ]
    empty_df = create_literal_df(spark, types, [])
    assert dict(empty_df.dtypes) == types and empty_df.isEmpty()


def test_validation_reports_every_failed_rule_per_row(table):
    df = table("a string, b string", [("x", None), (None, "😀😀"), (None, "abc")])
    result = validate_rows(df, not_null_rules("a") | too_long({"b": 2}))
    assert lines(result.accepted) == ["x;"]
    assert lines(result.quarantined()) == [
        ";abc;missing a; over-long b",
        ";😀😀;missing a",
    ]


def test_exact_duplicates_are_removed_and_null_versus_value_is_a_conflict(table):
    data = [
        (1, "a", None),
        (1, "a", None),
        (2, "a", 1),
        (2, "a", None),
        (3, "a", 1),
        (3, "b", 1),
        (3, "b", 1),
    ]
    result = agreed_versions(table("id int, name string, n int", data), "id")
    assert rows(result.accepted) == [(1, "a", None)]
    assert lines(result.quarantined(), "id") == ["2", "2", "3", "3", "3"]


def test_latest_version_keeps_entire_row_including_nulls(table):
    df = table(
        "t int, serial int, id int, name string",
        [(2, 1, 7, "b"), (2, 2, 7, None), (1, 9, 7, "a")],
    )
    assert rows(get_latest_versions(df, "id", ["t", "serial"])) == [(2, 2, 7, None)]


def test_upsert_updates_inserts_and_keeps_unmatched_rows(table):
    target = table("id int, name string", [(1, "kept"), (2, "old"), (3, "same")])
    changes = table("name string, id int", [(None, 2), ("same", 3), ("new", 4)])
    merged = upsert(target, changes, "id")
    expected = ["1;kept;kept", "2;;updated", "3;same;updated", "4;new;inserted"]
    assert lines(add_upsert_action(merged, target, changes, "id")) == expected
    assert rows(upsert(merged, changes, "id")) == rows(merged)


def test_left_join_many_equals_a_left_join(table):
    left = table("k int, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    right = table("k int, b int", [(1, 4), (1, 4), (1, None), (3, 5), (None, 6)])
    assert rows(left_join_many(left, right, "k")) == rows(left.join(right, "k", "left"))


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(spark):
    members = spark.range(-3000, 6000).selectExpr("id * 1000003 AS id")
    keyed_rows = rows(assign_surrogate_keys(members, "id", "sk"))
    assert [sk for sk, _ in keyed_rows] == list(range(1, 9001))
    assert rows(assign_surrogate_keys(members.repartition(5), "id", "sk")) == keyed_rows


def test_new_member_keys_start_after_max_existing_key(table):
    existing_df = table("sk int, id int", [(1, 10), (5, 20)])
    new_members = get_new_members(
        existing_df, table("id int", [[20], [30], [40]]), "id", "sk"
    )
    assert (lines(new_members, "sk"), lines(new_members, "id")) == (
        ["6", "7"],
        ["30", "40"],
    )


def test_row_keys_are_unique_for_duplicate_rows(spark):
    df = materialize(
        spark.range(0, 100, numPartitions=7).selectExpr("1 AS same"), "test"
    )
    assert rows(with_row_keys(df, "sk", after=2**40)) == [
        (2**40 + n, 1) for n in range(1, 101)
    ]


def test_row_keys_skip_excluded_rows_and_evaluate_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = (
        spark.range(0, 3000, numPartitions=5)
        .mapInArrow(count_rows, "id long")
        .selectExpr("least(id % 9, 3) AS day")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"}):
        row_keys = rows(
            with_row_keys(df.hint("rebalance", "day"), "sk", counted="day > 0"), "sk"
        )
    assert (
        row_keys == [(None,)] * 334 + [(n,) for n in range(1, 2667)]
        and row_counter.value == 3000
    )


@pytest.mark.parametrize(("word_bits", "most_others"), [(21, 10), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, word_bits, most_others
):
    df = spark.range(21_000).selectExpr("nullif(id, 0) AS k")
    bloom_filter = KeyFilter(df.filter("coalesce(k, 0) % 21 = 0"), word_bits)
    candidates, excluded = (
        {key for key, in rows(filter_fn(df, "k"))}
        for filter_fn in (bloom_filter.possible, bloom_filter.ruled_out)
    )
    assert {None, *range(21, 21_000, 21)} <= candidates and len(
        candidates
    ) <= 1000 + most_others
    assert len(candidates) + len(excluded) == len(candidates | excluded) == 21_000


@pytest.mark.parametrize("broadcast_limit", ["32m", "-1"])
def test_band_lookup_handles_open_ranges_gaps_and_shared_bins(
    spark, table, broadcast_limit
):
    bands = [
        ("a", None, -7),
        ("b", -2, 0),
        ("c", 1, 1),
        ("d", 2, 4000),
        ("e", 4500, None),
    ]
    domain = range(-5000, 5000)
    values = [None, *range(-30, 30), *range(-6001, 6001, 250), 4000, 4001, 4500]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = lookup_band(
            table("v int", zip(values)),
            "v",
            table("k string, a int, b int", bands),
            domain,
        )
        assert ("Broadcast" in get_final_plan(result)) == (broadcast_limit != "-1")
    band_by_value = {
        v: name
        for name, low, high in bands
        for v in domain
        if (low or v) <= v <= (v if high is None else high)
    }
    assert len(rows(result)) == len(values) and dict(rows(result)) == {
        value: band_by_value.get(value) for value in values
    }


def test_reports_overlapping_reversed_and_too_many_bands(spark, table):
    bands = [
        (1, None, 9),
        (2, 10, 50),
        (3, 20, 30),
        (4, 50, 60),
        (5, 80, 70),
        (6, 90, None),
        (7, 95, 95),
    ]
    assert count_band_violations(table("k int, a int, b int", bands)) == {
        "overlapping band": 3,
        "reversed band": 1,
    }
    assert count_band_violations(table("k int, a int, b int", bands[:2])) == {}
    assert "too many bands" in count_band_violations(
        spark.range(MAX_BANDS + 1).select("id", "id", "id")
    )


def test_running_totals_cross_block_boundaries(table):
    values = [(n, 5 if n % 3 == 0 else n % 17 - 3) for n in range(400)]
    result = add_running_totals(
        table("id int, v int", values),
        [F.desc("v"), "id"],
        {"place": "1", "so_far": "v"},
    )
    ordered = sorted(values, key=lambda row: (-row[1], row[0]))
    totals = accumulate(value for _, value in ordered)
    expected = [
        (rank, row[0], total)
        for rank, (row, total) in enumerate(zip(ordered, totals), 1)
    ]
    assert rows(result, "place", "id", "so_far") == expected


def test_validity_periods_for_key_spanning_many_blocks(table):
    rng = random.Random(2)
    timelines = {
        1: [rng.choice([None, 1, 2]) for _ in range(150)] + [None] * 250 + [1],
        2: [None],
        3: [4, 4, 5, 4],
    }
    observations = [
        (k, time or None, value)
        for k, values in timelines.items()
        for time, value in enumerate(values)
    ]
    expected = []
    for k, values in timelines.items():
        changes = [
            next(run)
            for _, run in groupby(enumerate(values), key=lambda entry: entry[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            pairwise([*changes, (None, None)]), 1
        ):
            expected.append((k, version, value, start or None, end))
    assert (
        rows(
            build_validity_periods(
                table("k int, valid_from int, v int", observations), "k", "v"
            )
        )
        == expected
    )


def test_tiled_group_generates_each_pair_once(table):
    groups = {1: range(23), 2: range(20, 24), 3: [5]}
    members = table(
        "g int, item int", [(g, item) for g, items in groups.items() for item in items]
    )
    expected = sorted(
        pair for items in groups.values() for pair in combinations(items, 2)
    )
    assert rows(generate_pairs_in_groups(members, "g", "item", tile=4)) == expected


@pytest.fixture(scope="module")
def basket_contents() -> list[list[int]]:
    rng = random.Random(3)
    random_baskets = [
        sorted(rng.sample(range(-2, 22), size))
        for size in [1, 2, 3, 4] * 8 + [9, 10, 11, 12, 12, 13]
    ]
    return random_baskets + [[1, 2, 3, 30, 31]] * 3


@pytest.fixture(scope="module")
def baskets(table, basket_contents) -> Baskets:
    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_contents)
        for item in items + items[:1]
    ]
    return Baskets(table("basket bigint, item bigint", basket_items))


@pytest.mark.parametrize("tile", [3, 512], ids=["with oversized baskets", "without"])
def test_frequent_pairs(baskets, basket_contents, tile):
    counts = Counter(
        pair for items in basket_contents for pair in combinations(items, 2)
    )
    assert rows(baskets.frequent_pairs(3, tile)) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= 3
    )


def test_frequent_itemsets(baskets, basket_contents):
    itemsets = (
        itemset
        for items in basket_contents
        for size in range(2, 14)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), n) for itemset, n in Counter(itemsets).items() if n >= 3
    )
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert rows(baskets.frequent_sets(3)) == expected


def test_connected_components_of_long_chain_hub_and_cycle(table):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 240)),
        *pairwise([-3, -1, -2, -3]),
        (900, 900),
    ]
    components = graphs.connected_components(
        table("low bigint, high bigint", map(sorted, edges))
    )
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(201, 240), 500], 200)
        | {-1: -3, -2: -3}
    )
    assert rows(components) == sorted(expected.items())


def test_page_rank_with_high_degree_node_split_into_slices(table, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_SLICE", 3)
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [(1, 2, 7), (20, 21, 5)]
    directed_edges = edges + [(high, low, weight) for low, high, weight in edges]
    out_weight = {
        node: sum(w for source, _, w in directed_edges if source == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(out_weight, 1 / len(out_weight))
    for _ in range(6):
        contribs = {
            node: sum(
                scores[s] * w / out_weight[s]
                for s, target, w in directed_edges
                if target == node
            )
            for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    ranks = graphs.page_rank(
        table("low int, high int, w int", edges), "w", damping=0.85, iterations=6
    )
    assert dict(rows(ranks, "node", "score")) == pytest.approx(scores, rel=1e-12)


def test_conform_casts_reorders_and_defaults_only_missing_columns(table):
    df = table("code string, extra int, name string, id string", [("A", 9, "Ana", "1")])
    assert rows(PLAYER.conform(df)) == [(1, "Ana", "A", 0)]
    assert rows(PLAYER.conform(df.selectExpr("*", "NULL AS goals"))) == [
        (1, "Ana", "A", None)
    ]


def test_counts_every_constraint_violation_type(table):
    players = [
        (1, "Ana", "A", 0),
        (1, None, None, 0),
        (2, "Bruno", "a", 0),
        (None, "Caio", "a", 0),
    ]
    dfs = {
        "team": table("code string", [["A"], ["B"], ["B"], ["B"]]),
        "player": table("id int, name string, code string, goals int", players),
    }
    assert find_violations(dfs, [TEAM, PLAYER]) == [
        ("player", "missing id", 1),
        ("player", "missing name", 1),
        ("player", "over-long name", 2),
        ("player", "repeated id", 2),
        ("player", "unknown code", 2),
        ("team", "repeated code", 3),
    ]
    with pytest.raises(ConstraintError, match="team: repeated code on 3 rows"):
        enforce_constraints(dfs, [TEAM])
    assert lines(
        get_violating_rows(dfs, PLAYER, find_violations(dfs, [PLAYER])),
        "name",
        "reason",
    ) == [
        ";missing name; repeated id",
        "Ana;repeated id",
        "Bruno;over-long name; unknown code",
        "Caio;missing id; over-long name; unknown code",
    ]


@pytest.mark.parametrize(
    ("parent_keys", "unknown"), [([1, 2, 3], 2), ([1, 3], 3), ([], 5)]
)
def test_foreign_key_check_with_and_without_gaps_in_parent_keys(
    table, parent_keys, unknown
):
    parent = Table("parent", (key("sk", "int"),))
    child = Table("child", (foreign_key("sk", parent),))
    dfs = {
        "parent": table("sk int", zip(parent_keys)),
        "child": table("sk int", zip([None, 0, 1, 2, 3, 4])),
    }
    for tables_to_check in ([parent, child], [child]):
        assert find_violations(dfs, tables_to_check) == [
            ("child", "unknown sk", unknown)
        ]
