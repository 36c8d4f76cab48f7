"""Tests for table publishing, scratch storage and session tuning."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starmart.operators.upsert import rebuild_affected_partitions
from starmart.session import apply_session_defaults, tune_shuffle_partitions
from starmart.sources import store as store_module
from starmart.sources.raw import open_folder, open_query_input
from starmart.sources.scratch import new_scratch_path, get_checkpoint_dir
from starmart.sources.store import YEAR
from tests.support import (
    with_failing_column,
    lines,
    reopen_store,
    get_scan_metrics,
    settings,
)


def test_draft_is_invisible_to_readers_until_published(store, table):
    store.replace({"a": table("n int", [[1]]), "b": table("n int", [[1]])})
    draft, reader = store.draft(), reopen_store(store)
    draft.replace_all({"a": store["a"].selectExpr("n + 1 AS n"), "c": store["a"]})
    assert {name: lines(df) for name, df in reopen_store(store).items()} == {
        "a": ["1"],
        "b": ["1"],
    }
    draft.publish()
    assert {name: lines(df) for name, df in reopen_store(store).items()} == {
        "a": ["2"],
        "b": ["1"],
        "c": ["1"],
    }
    assert lines(reader["a"]) == ["1"]
    assert [Path(folder).parent.name for folder in store.unused_folders()] == ["a"]


def test_no_tables_are_published_if_any_write_fails(store, table):
    store.replace(
        {"a": table("s string", [["old"]]), "b": table("s string", [["old"]])}
    )
    with pytest.raises(PySparkException, match="lost input"):
        store.replace(
            {
                "a": table("s string", [["new"]]),
                "b": with_failing_column(store["b"], "s"),
            }
        )
    assert [lines(df) for df in reopen_store(store).values()] == [["old"], ["old"]]


def test_second_concurrent_writer_fails_to_publish(store):
    first_draft = store.draft()
    second_draft = reopen_store(store).draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_finished_tables_are_reused_only_when_resuming_same_unpublished_run(
    store, table
):
    store.draft(run_id="night").replace("t", table("n int", [[1]]))
    assert not store.draft(run_id="other").finished
    resumed_draft = store.draft(run_id="night")
    resumed_draft.replace("t", table("n int", [[2]]))
    resumed_draft.publish()
    assert lines(store["t"]) == ["1"]
    assert not store.draft(run_id="night").finished


def test_append_validates_schema_and_exposes_added_rows(store, table):
    store.replace({"t": table("n int", [[1]])})
    draft = store.draft()
    with pytest.raises(ValueError, match="has the columns"):
        draft.append("t", table("n string", [["2"]]))
    draft.append("t", table("n int", [[2]]))
    assert (lines(draft["t"]), lines(draft.added("t"))) == (["1", "2"], ["2"])
    with pytest.raises(ValueError, match="already changed"):
        draft.append("t", table("n int", [[3]]))


def test_upsert_rewrites_only_affected_partitions_and_keeps_serial_high_water_mark(
    store, table
):
    schema = f"k int, serial int, {YEAR} int"
    initial_rows = [
        (1, 1, 2022),
        (2, 9, 2023),
        (2, 2, 2023),
        (3, 3, 2023),
        (None, 4, 2023),
    ]
    for batch in (initial_rows, [(2, 5, 2023)], [], [(4, 6, 2024)] * 2):
        draft = store.draft()
        changes_df = table(schema, batch)
        replacement_df = (
            rebuild_affected_partitions(draft.table("t"), changes_df, "k", [YEAR])
            if store
            else changes_df
        )
        draft.exchange("t", replacement_df, serial="serial")
        assert not store or "1;1" not in lines(draft.added("t"))
        draft.publish()
    reopened_store = reopen_store(store)
    rows_by_year = [
        lines(reopened_store.of_year("t", year)) for year in (2021, 2022, 2023, 2024)
    ]
    assert rows_by_year == [[], ["1;1"], [";4", "2;5", "3;3"], ["4;6"] * 2]
    assert reopened_store.last_serial("t") == 9 and get_scan_metrics(
        reopened_store.of_year("t", 2022), "serial"
    ) == (1, 1)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "x") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_checkpoint_dir(spark)) for path in paths
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_defaults_do_not_override_explicit_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        assert (
            apply_session_defaults(spark).conf.get("spark.sql.files.openCostInBytes")
            == "1m"
        )


def test_opening_tables_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    open_folder(session, str(tmp_path))
    store_module.TableStore(session, str(tmp_path))
    assert session.conf.getAll == original_conf


def test_initial_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    tune_shuffle_partitions(session, str(tmp_path), str(tmp_path / "absent"))
    assert session.conf.get(conf_key, None) is None
    with (tmp_path / "sparse").open("wb") as file:
        file.truncate(1 << 30)
    tune_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(conf_key) == "16"


def test_named_query_partition_size_depends_only_on_tables_read(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for name, size_bytes in (("cidades", 1), ("pedidos", 1 << 33)):
        with (tmp_path / f"{name}.parquet").open("wb") as file:
            file.truncate(size_bytes)
    tables = open_query_input(session, str(tmp_path))
    assert [
        tables[name] and session.conf.get(conf_key) for name in ("cidades", "pedidos")
    ] == ["2m", "128m"]


def test_sequential_ids_compress_to_under_two_bytes_each(spark, store):
    store.replace({"t": spark.range(0, 200_000, numPartitions=1)})
    assert store.folder.size() < 400_000 and store["t"].count() == 200_000
