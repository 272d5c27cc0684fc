"""Tests for atomic table publishing and the session's shared folder."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnlens.errors import (
    InvalidInputError,
    MissingDataError,
    PublicationError,
    SizeLimitError,
)
from churnlens.session import collect_bounded, get_shared_folder, temporary_settings
from churnlens.sources import warehouse as warehouse_module
from churnlens.sources.folders import Folder
from churnlens.sources.tables import read_table
from churnlens.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows


def make_id_value_df(spark, *rows):
    return make_df(spark, "id int, value string", rows)


def test_changes_are_invisible_until_release_commits(spark, warehouse):
    other_reader = Warehouse(spark, warehouse.root)
    with warehouse.release() as release:
        release.replace("first", make_id_value_df(spark, (1, "a")))
        release.note("remark", {"rows": 1})
        assert not other_reader.has("first")
    assert collect_sorted_rows(other_reader.read("first")) == [(1, "a")]
    assert other_reader.entry("remark") == {"rows": 1}


def test_failed_release_publishes_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("first", make_id_value_df(spark, (1, "a")))
        raise ZeroDivisionError
    with pytest.raises(MissingDataError):
        warehouse.read("first")
    assert len(warehouse.unused_folders()) == 1


def test_new_reader_loads_latest_release(spark, warehouse):
    for version in range(1, 12):
        with warehouse.release() as release:
            release.note("number", version)
        assert Warehouse(spark, warehouse.root).entry("number") == version


def test_concurrent_releases_conflict_only_on_same_entry(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.release() as outer_release, other_writer.release() as inner_release:
        outer_release.note("slow", 1)
        inner_release.note("quick", 1)
    assert warehouse.has("slow") and warehouse.has("quick")

    with pytest.raises(
        PublicationError
    ), warehouse.release() as outer_release, other_writer.release() as inner_release:
        outer_release.note("shared", "slow")
        inner_release.note("shared", "quick")
    assert warehouse.entry("shared") == "quick"


def test_commit_retries_with_next_version_after_collision(warehouse, monkeypatch):
    create_text = Folder.create_text

    def create_after_concurrent_commit(folder, name, text):
        monkeypatch.undo()
        create_text(folder, name, '{"rival": 1}')
        return create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_after_concurrent_commit)
    with warehouse.release() as release:
        release.note("mine", 2)
    assert (warehouse.entry("rival"), warehouse.entry("mine")) == (1, 2)


def test_appends_compact_folders_incrementally(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MERGED_FOLDERS", 3)
    partition_date = F.date_add(F.lit(date(2024, 1, 1)), F.col("id") % 2)
    folder_counts = []
    for row_id in range(10):
        with warehouse.release() as release:
            release.append("log", make_id_value_df(spark, (row_id, "a")))
            release.append_by_date(
                "dated", make_id_value_df(spark, (row_id, "a")), partition_date
            )
        folder_counts.append(len(warehouse.entry("log")["folders"]))
        assert len(warehouse.entry("dated")["folders"]) <= 4
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    for name in ("log", "dated"):
        assert collect_sorted_rows(warehouse.read(name)) == [
            (row_id, "a") for row_id in range(10)
        ]


def test_append_allows_new_columns_and_rejects_missing_columns(spark, warehouse):
    with warehouse.release() as release:
        release.append("grown", make_id_value_df(spark, (1, "a")).select("id"))
        release.append("grown", make_id_value_df(spark, (2, "b")))
        with pytest.raises(InvalidInputError):
            release.append("grown", make_id_value_df(spark, (3, "c")).select("id"))
    assert collect_sorted_rows(warehouse.read("grown")) == [(1, None), (2, "b")]


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, warehouse):
    with warehouse.release() as release:
        for row_id in (1, 1, 2):
            release.append("log", make_id_value_df(spark, (row_id, "a")))
        release.upsert("keyed", make_id_value_df(spark, (1, "a")), ["id"])
    original_folders = warehouse.entry("log")["folders"]
    warehouse.compact("log")
    assert collect_sorted_rows(warehouse.read("log")) == [(1, "a"), (1, "a"), (2, "a")]
    assert warehouse.unused_folders() == sorted(original_folders)
    with pytest.raises(InvalidInputError):
        warehouse.compact("keyed")


def test_upserts_update_and_delete_rows_across_rewrites(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_FOLDERS", 2)
    batches = [
        ([(1, "a"), (2, "a"), (3, "a")], []),
        ([(1, "b")], [(2,)]),
        ([(2, "c")], [(3,)]),
    ]
    for rows, deleted_keys in batches:
        with warehouse.release() as release:
            release.upsert(
                "current",
                make_id_value_df(spark, *rows),
                ["id"],
                make_id_value_df(spark, *deleted_keys),
            )
    assert collect_sorted_rows(warehouse.read("current")) == [(1, "b"), (2, "c")]
    assert len(warehouse.entry("current")["folders"]) == 2


def test_default_warehouse_root_is_under_shared_folder(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert Path(Warehouse(spark).root).parent == Path(get_shared_folder(spark))


def test_relative_root_resolves_to_absolute_path(spark):
    root = Warehouse(spark, "some/where/").root
    assert root.startswith("file:/") and root.endswith("/some/where")


def test_read_table_does_not_modify_session_config(spark, tiny_data_dir):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with temporary_settings(spark, {config_key: "12345"}):
        spark.conf.unset(config_key)
        original_config = spark.conf.getAll
        read_table(Warehouse(spark).spark, tiny_data_dir, "members").count()
        assert spark.conf.getAll == original_config


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "rows")
