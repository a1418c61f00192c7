"""Tests for the store's transactional guarantees and for scratch folder handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from orderloom.sources import store
from orderloom.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    tracked_scratch,
)
from orderloom.sources.store import CommitConflict, Store
from tests.support import (
    bag,
    configured,
    get_parquet_mtimes,
    get_final_plan,
    create_dataframe,
)


def create_key_value_df(spark, *rows):
    return create_dataframe(spark, "key bigint, value string", rows).coalesce(1)


def content(source, table_name="t") -> dict:
    rows = source.read(table_name).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_writes_are_invisible_until_commit_and_snapshots_are_immutable(spark, store):
    store.publish({"t": create_key_value_df(spark, (1, "old"))})
    old_snapshot = store.snapshot()
    transaction = store.begin()
    transaction.replace_all(
        {"t": create_key_value_df(spark, (1, "new")), "u": create_key_value_df(spark)}
    )
    assert content(transaction) == {1: "new"}
    assert content(store) == {1: "old"} and "u" not in store.snapshot()

    transaction.commit()
    reopened_store = Store(spark, store.folder.path)
    assert content(reopened_store) == {1: "new"} and content(reopened_store, "u") == {}
    assert content(old_snapshot) == {1: "old"}


def test_failed_write_commits_nothing(spark, store):
    failing_df = spark.range(3).selectExpr(
        "id", "assert_true(id < 2) IS NULL AS checked"
    )
    with pytest.raises(PySparkException):
        store.publish({"t": create_key_value_df(spark, (1, "a")), "u": failing_df})
    assert store.snapshot().names == []
    with pytest.raises(LookupError, match="no table 't'"):
        store.read("t")


def test_concurrent_commit_raises_conflict(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("t", create_key_value_df(spark, (1, "first")))
    second_txn.replace("t", create_key_value_df(spark, (1, "second")))
    first_txn.commit()
    with pytest.raises(CommitConflict):
        second_txn.commit()
    assert content(store) == {1: "first"}


def test_upsert_updates_inserts_and_deletes_without_rewriting_files(spark, store):
    store.publish({"t": create_key_value_df(spark, (1, "a"), (2, "b"), (None, "c"))})
    original_mtimes = get_parquet_mtimes(store.folder.path)
    for patch_rows in (
        [(2, None), (3, "d"), (None, "e")],
        [(3, None), (9, None)],
        [(2, "back")],
    ):
        with store.begin() as transaction:
            transaction.upsert(
                "t",
                create_key_value_df(spark, *patch_rows),
                ["key"],
                delete_when="value IS NULL",
            )
    assert content(store) == {1: "a", 2: "back", None: "e"}
    assert original_mtimes.items() <= get_parquet_mtimes(store.folder.path).items()


def test_upserts_are_compacted_above_patch_limit(spark, store, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_PATCHES", 2)
    with store.begin() as transaction:
        for step in range(5):
            transaction.upsert(
                "t",
                create_key_value_df(spark, (0, str(step)), (step + 1, "x")),
                ["key"],
            )
    assert content(store) == {0: "4"} | dict.fromkeys(range(1, 6), "x")
    assert len({Path(file).parent for file in store.read("t").inputFiles()}) <= 3


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store.MAX_PATCHES", 3)
    store.publish(
        {"t": spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")}
    )
    expected = content(store)
    original_files = set(store.read("t").inputFiles())
    with store.begin() as transaction:
        for step in range(1, 8):
            patch_df = create_key_value_df(spark, (0, str(step)), (step, None))
            transaction.upsert("t", patch_df, ["key"], delete_when="value IS NULL")
            del expected[step]
    files = set(store.read("t").inputFiles())
    assert content(store) == expected | {0: "7"}
    assert original_files < files and len({Path(file).parent for file in files}) <= 4


@pytest.mark.parametrize(("listed", "broadcast"), [(10, 10**6), (1, 10**6), (1, 0)])
@pytest.mark.parametrize("key", [["key"], ["key", "value"]])
def test_read_matching_is_consistent_across_lookup_strategies(
    spark, store, monkeypatch, key, listed, broadcast
):
    monkeypatch.setattr("orderloom.operators.joins.MAX_FILTER_VALUES", listed)
    monkeypatch.setattr("orderloom.operators.joins.MAX_BROADCAST_KEY_BYTES", broadcast)
    transaction = store.begin()
    transaction.replace(
        "t", create_key_value_df(spark, (1, "a"), (2, "a"), (3, "c"), (4, "d"))
    )
    transaction.upsert(
        "t", create_key_value_df(spark, (3, "c"), (5, "e"), (6, "f")), key, "key = 3"
    )
    batch_df = create_key_value_df(
        spark, (1, "a"), (1, "a"), (3, "c"), (5, "e"), (9, "z"), (None, None)
    )
    assert sorted(transaction.read_matching("t", batch_df, key).collect()) == [
        (1, "a"),
        (5, "e"),
    ]


def test_derived_table_is_dropped_when_commit_changes_its_source(spark, store):
    def derived_table_exists_after(*steps: str) -> bool:
        with store.begin() as transaction:
            operations = {
                "derive": lambda: transaction.replace(
                    "u", transaction.read("t"), sources=["t"]
                ),
                "append": lambda: transaction.append(
                    "t", create_key_value_df(spark, (1, "a"))
                ),
                "upsert": lambda: transaction.upsert(
                    "t", create_key_value_df(spark, (1, "b")), ["key"]
                ),
                "compact": lambda: transaction.compact("t"),
            }
            for step in steps:
                operations[step]()
        return "u" in store.snapshot()

    assert derived_table_exists_after(
        "append", "derive"
    ) and derived_table_exists_after("compact")
    assert not derived_table_exists_after("append") and not derived_table_exists_after(
        "derive", "upsert"
    )


def test_appends_are_compacted_without_rewriting_base_files(spark, store, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_APPENDS", 3)
    store.publish({"t": create_key_value_df(spark, (0, "x"))})
    original_files = set(store.read("t").inputFiles())
    with store.begin() as transaction:
        for step in range(1, 5):
            transaction.append("t", create_key_value_df(spark, (step, "x")))
    assert content(store) == dict.fromkeys(range(5), "x")
    files = set(store.read("t").inputFiles())
    assert original_files < files and len({Path(file).parent for file in files}) == 3


def test_append_can_reuse_deleted_key(spark, store):
    with store.begin() as transaction:
        transaction.append("t", create_key_value_df(spark, (1, "a"), (2, "b")))
        transaction.upsert(
            "t", create_key_value_df(spark, (2, None)), ["key"], delete_when="true"
        )
        transaction.append(
            "t",
            create_key_value_df(spark, (2, "new")).selectExpr(
                "value", "0 AS extra", "key"
            ),
        )
    assert content(store) == {1: "a", 2: "new"}


def test_append_split_creates_all_tables_including_empty_ones(spark, store):
    columns_by_table = {
        "low": ["key", "value"],
        "high": ["value", "key"],
        "unused": ["key", "value"],
    }
    with store.begin() as transaction:
        df = create_key_value_df(spark, (1, "a"), (7, "b"))
        transaction.append_split(df, "IF(key < 5, 'low', 'high')", columns_by_table)
    assert [content(store, name) for name in columns_by_table] == [
        {1: "a"},
        {"b": 7},
        {},
    ]


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with configured(spark, settings):
        df = materialize(spark.range(5), "test")
    assert df.count() == 5
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_scratch_cleanup_deletes_only_files_from_tracked_block(spark):
    before_df = materialize(spark.range(1), "test")
    with tracked_scratch() as cleanup, tracked_scratch():
        tracked_df = materialize(before_df, "test")
    after_df = materialize(tracked_df, "test")
    cleanup()
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (before_df, tracked_df, after_df)
    ]
    assert [file.exists() for file in files] == [True, False, True]


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


@pytest.mark.parametrize("compacted", [False, True])
def test_delete_range_removes_rows_across_files_and_allows_reinsert(
    spark, store, compacted
):
    def create_df(value: str, *keys: int | None):
        return create_dataframe(
            spark, "id bigint, value string", [(key, value) for key in keys]
        )

    transaction = store.begin()
    transaction.append("t", create_df("old", 1, 2, None))
    transaction.upsert("t", create_df("changed", 2), ["id"])
    transaction.append_after("t", create_df("new", 3, 4), "id", 2)
    assert "Aggregate" not in get_final_plan(transaction.read("t"))
    transaction.upsert("t", create_df("changed", 4), ["id"])
    if compacted:
        transaction.compact("t")
    transaction.delete_range("t", "id", 3, 4)
    remaining_rows = bag(create_df("old", 1, None)) + bag(create_df("changed", 2))
    assert bag(transaction.read("t")) == remaining_rows
    transaction.append_after("t", create_df("again", 3, 4), "id", 2)
    assert bag(transaction.read("t")) == remaining_rows + bag(create_df("again", 3, 4))
