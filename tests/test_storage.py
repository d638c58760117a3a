from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_multiset, make_df, collect_dict, settings
from wiretally import Store
from wiretally.functions.columns import sum_columns
from wiretally.storage import scratch
from wiretally.storage import store as store_module
from wiretally.storage.store import ConcurrentWriteError, Table

COUNTS = Table("counts", "key bigint, n bigint", bucket_by=["key"])
NOTES = Table("notes", "key bigint, n bigint")
DAILY = Table("daily", "on_day date, n bigint", partition_by="on_day")


def add_up(stored, new):
    return stored.union(new).groupBy(stored.columns[0]).agg(*sum_columns("n"))


def make_counts_df(spark, *rows):
    return make_df(spark, rows, COUNTS.schema)


def upsert(store, table, df):
    with store.transaction() as transaction:
        return transaction.upsert(table, df, add_up)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_unwritten_table_reads_as_empty(store):
    assert store.read(COUNTS).dtypes == [("key", "bigint"), ("n", "bigint")]
    assert store.read(COUNTS).isEmpty()


def test_transaction_commits_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.replace(COUNTS, make_counts_df(spark, (1, 1)))
        assert transaction.read(COUNTS).count() == 1
        assert store.read(COUNTS).isEmpty()
        transaction.replace(NOTES, make_counts_df(spark, (2, 2)))
    reader = Store(spark, store.root)
    assert (reader.read(COUNTS).count(), reader.read(NOTES).count()) == (1, 1)


def test_failed_transaction_leaves_only_obsolete_folders(spark, store):
    upsert(store, COUNTS, make_counts_df(spark, (1, 1)))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace(COUNTS, make_counts_df(spark, (1, 99)))
        raise KeyboardInterrupt
    assert collect_dict(store.read(COUNTS), "key", "n") == {1: 1}
    (obsolete_folder,) = store.obsolete_folders()
    assert collect_dict(spark.read.parquet(obsolete_folder), "key", "n") == {1: 99}


def test_empty_transaction_creates_no_version(store):
    with store.transaction():
        pass
    assert store.snapshot().version == 0


def test_snapshot_finds_latest_version_after_each_commit(store):
    for batch_id in range(1, 20):
        with store.transaction() as transaction:
            transaction.batches["job"] = batch_id
        assert store.snapshot().batches == {"job": batch_id}


def test_concurrent_write_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.replace(COUNTS, make_counts_df(spark, (1, 99)))
        upsert(Store(spark, store.root), COUNTS, make_counts_df(spark, (1, 1)))
    assert collect_dict(store.read(COUNTS), "key", "n") == {1: 1}


def test_upsert_merges_keys_across_shuffle_partition_counts(spark, store):
    df = spark.range(100).select(col("id").alias("key"), lit(1).alias("n"))
    for num_partitions, expected_buckets in ((3, 3), (2, 3), (5, 5)):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            upsert(store, COUNTS, df)
        assert [part.buckets for part in store.snapshot().parts["counts"]] == [
            expected_buckets
        ]
    bucketed_df = store.snapshot().read_by_key(COUNTS)
    assert collect_multiset(
        bucketed_df.join(df.select("key").hint("merge"), "key"), "n"
    ) == {(3,): 100}
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_append_compacts_folders_at_limit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 2)
    for key in range(4):
        with store.transaction() as transaction:
            transaction.append(COUNTS, make_counts_df(spark, (key, 1)))
    assert len(store.snapshot().parts["counts"]) == 2
    assert collect_dict(
        store.snapshot().read_by_key(COUNTS), "key", "n"
    ) == dict.fromkeys(range(4), 1)


def test_upsert_rewrites_only_affected_partitions(spark, store):
    day1, day2 = date(2026, 3, 1), date(2026, 3, 2)
    schema = "on_day string, n bigint"
    upsert(store, DAILY, make_df(spark, [(str(day1), 1), (str(day2), 2)], schema))
    unchanged_part, replaced_part = store.snapshot().parts["daily"]

    assert upsert(store, DAILY, make_df(spark, [(str(day2), 5)], schema)) == [str(day2)]
    assert unchanged_part in store.snapshot().parts["daily"]
    assert collect_dict(store.read(DAILY), "on_day", "n") == {day1: 1, day2: 7}
    assert collect_dict(store.snapshot().read(DAILY, [day2]), "on_day", "n") == {
        day2: 7
    }
    obsolete = store.obsolete_folders()
    assert f"{store.root}/{replaced_part.folder}" in obsolete
    assert not any(
        f"{store.root}/{unchanged_part.folder}".startswith(folder)
        for folder in obsolete
    )


def test_store_path_supports_special_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a=1 [b]{c}*+%20'"))
    for _ in range(2):
        upsert(store, COUNTS, make_counts_df(spark, (1, 1)))
    assert collect_dict(store.read(COUNTS), "key", "n") == {1: 2}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    (unscoped_file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        assert to_local_path(scoped_file).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert to_local_path(scoped_file).exists()
    assert not to_local_path(scoped_file).exists()
    assert to_local_path(unscoped_file).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )
