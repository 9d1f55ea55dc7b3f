"""Tests for tables, releases, the catalog and scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, struct, when

from einklang.operators.frames import constant_table
from einklang.storage import tables
from einklang.storage.folders import Folder
from einklang.storage.scratch import materialize, materialized, get_checkpoint_dir
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: constant_table(spark, pairs, "k STRING, v INT")


def test_replace_resolves_columns_by_name_and_preserves_schema_and_views(
    spark, warehouse, rows
):
    table = warehouse.table("raw/things")
    table.replace(rows(("a", 1)))
    view = warehouse.publish_view(
        "staging", "v", f"SELECT * FROM {warehouse.expose('raw', 'things')}"
    )

    table.replace(rows(("b", 2)).select("v", "k"))
    warehouse.expose("raw", "things")
    assert_same_rows(spark.table(view), [("b", 2)])
    assert_same_rows(table.replace(rows(("c", 3)).select("k")), [("c", None)])
    with pytest.raises(ValueError, match="no column extra"):
        table.replace(rows(("d", 4)).withColumn("extra", lit(1)))


def test_failed_write_preserves_existing_rows(warehouse, rows):
    table = warehouse.table("t", key=["k"])
    snapshot_df = table.replace(rows(("a", 1)))
    failing_df = rows(("a", 2), ("b", 3)).selectExpr(
        "k", "if(v = 3, raise_error('lost'), v) AS v"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="lost"):
            write(failing_df.repartition(2))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows())
    assert_same_rows(table.read(), [])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_upserts_replace_all_rows_of_a_key_before_and_after_compaction(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = warehouse.table("t", key=["k"])
    table.upsert(rows(("a", 1), ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(rows(("a", 2), ("d", 2)))
    table.upsert(rows(("b", 3), ("d", 3), ("d", 3)))
    assert_same_rows(table.read(), [("a", 2), ("b", 3), ("c", 1), ("d", 3), ("d", 3)])
    assert_same_rows(warehouse.table("t").read(), table.read())
    table.upsert(rows(("d", 4)))
    assert len(table.releases.current().folders) == 1
    assert len(table.releases.unused_folders()) == 4
    assert_same_rows(table.read(), [("a", 2), ("b", 3), ("c", 1), ("d", 4)])


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = warehouse.table("t", key=["k"])
    table.upsert(spark.range(20_000).selectExpr("string(id) AS k", "0 AS v"))
    (base_folder,) = table.releases.current().folders
    for version in (1, 2, 3):
        table.upsert(rows(("7", version), (f"new {version}", version)))
    assert (
        table.releases.current().folders[0] == base_folder
        and len(table.releases.current().folders) == 2
    )
    assert_same_rows(table.read().selectExpr("count(*)", "sum(v)"), [(20_003, 9)])


@pytest.mark.parametrize("listed", [1, 5])
def test_matching_finds_rows_by_key_list_or_key_range(
    warehouse, rows, monkeypatch, listed
):
    monkeypatch.setattr(tables, "MAX_LISTED_KEYS", listed)
    table = warehouse.table("t", key=["k"])
    table.upsert(rows(*((key, 1) for key in "abcde")))
    table.upsert(rows(("d", 2)))
    assert_same_rows(
        table.matching(rows(("b", 9), ("d", 9), ("bb", 9))), [("b", 1), ("d", 2)]
    )


def test_merge_keeps_highest_version_regardless_of_arrival_order(warehouse, rows):
    table = warehouse.table("t", key=["k"])
    for batch in (
        [("a", 2), ("b", None)],
        [("a", 1), ("b", 1), ("b", 0)],
        [("a", 2), ("b", None)],
    ):
        table.merge(rows(*batch), ["v"])
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_upsert_moves_keys_between_table_and_quarantine(warehouse, rows):
    def build_validated_df(*pairs):
        return rows(*pairs).withColumn("rejection", when(col("v") < 0, struct("k")))

    table = warehouse.table("t", key=["k"])
    table.upsert(build_validated_df(("a", 1), ("b", -1)))
    table.upsert(build_validated_df(("a", -1), ("b", 1)))
    for _ in range(2):
        assert_same_rows(table.read(), [("b", 1)])
        assert_same_rows(table.quarantine(), [("a",)])
        table.compact()


def test_key_is_required_for_upsert_but_not_append(warehouse, rows):
    table = warehouse.table("t")
    table.append(rows(("a", 1)))
    assert_same_rows(table.append(rows(("a", 2))), [("a", 2)])
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    with pytest.raises(ValueError, match="needs a key"):
        table.upsert(rows())


def test_interrupted_release_is_not_published(warehouse):
    releases = warehouse.releases("export")
    with pytest.raises(KeyboardInterrupt), releases.publishing():
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        releases.current()


def test_existing_files_and_folders_are_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "second")
    with pytest.raises(FileExistsError):
        folder.create_temporary()
    assert folder.read_text("note") == "first"


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(rows(("a", 1)), "x").inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_materialized_context_cleans_up_on_exception(spark, rows):
    scratch_folder = Folder(spark, get_checkpoint_dir(spark))
    initial_names = scratch_folder.names()
    with pytest.raises(RuntimeError, match="stopped"), materialized(
        rows(("a", 1)), "rows"
    ) as materialized_df:
        assert_same_rows(materialized_df, [("a", 1)])
        assert len(scratch_folder.names()) == len(initial_names) + 1
        raise RuntimeError("stopped")
    assert scratch_folder.names() == initial_names


def test_non_temporary_folder_is_not_removed(spark, tmp_path):
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()
