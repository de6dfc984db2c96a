"""Tests for store releases, keyed tables and scratch storage."""

import tempfile
from types import SimpleNamespace

import pytest

from staffhouse.concurrency import run_concurrently
from staffhouse.sources.keyed_table import DELETED, KeyedTable
from staffhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_folder,
    temporary_tables,
)
from tests.comparison import assert_same_rows
from tests.records import make_df


def test_writes_are_visible_only_after_publish_and_old_releases_stay_readable(
    spark, store
):
    first = store.draft()
    first.replace("dw.numbers", spark.range(3))
    assert "dw.numbers" not in store.current()
    first.publish()

    second = store.draft()
    second.append("dw.numbers", spark.range(2))
    second.notes["seen"] = 5
    assert (
        second.read("dw.numbers").count(),
        store.current().read("dw.numbers").count(),
    ) == (5, 3)
    second.publish()
    assert (store.current().read("dw.numbers").count(), store.current().notes) == (
        5,
        {"seen": 5},
    )

    store.draft(from_scratch=True).publish()
    with pytest.raises(LookupError):
        store.current().read("dw.numbers")
    assert store.release(1).read("dw.numbers").count() == 3


def test_superseded_folders_exclude_current_release_and_active_draft(spark, store):
    def write_table(draft):
        draft.replace("dw.numbers", spark.range(1))
        return draft

    assert store.superseded_folders() == []
    old_release = write_table(store.draft()).publish()
    abandoned_draft = write_table(store.draft())
    write_table(store.draft()).publish()
    write_table(store.draft())
    assert store.superseded_folders() == old_release.folders(
        "dw.numbers"
    ) + abandoned_draft.folders("dw.numbers")


def test_conflicting_publish_is_rejected(store):
    first, second = store.draft(), store.draft()
    first.notes["writer"] = "one"
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert store.current().notes == {"writer": "one"}


def test_append_rejects_schema_mismatch(spark, store):
    draft = store.draft()
    draft.append("dw.numbers", spark.range(1))
    with pytest.raises(ValueError):
        draft.append("dw.numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, store):
    table, expected = KeyedTable("dw.values", ("key",), max_parts=2), {}
    for changes in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "z"},
        {2: "back", 3: None},
        {9: None},
    ]:
        draft = store.draft()
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            draft, make_df(spark, rows, f"key int, value string, {DELETED} boolean")
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(draft.publish()), list(expected.items()))
        assert len(store.current().folders(table.name)) <= 2


def test_scratch_tables_use_shared_folder_and_cleanup_is_scoped_to_context(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({SHARED_FOLDER_SETTING: str(tmp_path)})
    (tmp_path / "not ours").touch()
    outer_df = materialize(spark.range(0, 4, 1, 1))
    with temporary_tables(spark):
        run_concurrently(spark, lambda: materialize(spark.range(0, 4, 1, 1)))
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert outer_df.count() == 4 and (tmp_path / "not ours").exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_local_session_without_shared_folder_uses_temp_directory(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))
