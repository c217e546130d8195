from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.sources.filesystem import FileSystem
from tallyworks.sources.stored_table import (
    AppendLog,
    LoadId,
    KeyedTable,
    partition_by_hash,
)
from tests.support import assert_rows, create_df, get_physical_plan

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def create_table(spark, path: Path, **options) -> KeyedTable:
    return KeyedTable(
        spark,
        str(path),
        SCHEMA,
        add_up,
        **{"partitioning": partition_by_hash("key"), **options}
    )


def create_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "'a' AS key", "IF(id = 5, raise_error('lost'), 1L) AS n"
    )


def test_new_table_is_empty(spark, tmp_path):
    assert_rows(create_table(spark, tmp_path / "none").read(), [])
    assert_rows(AppendLog(spark, str(tmp_path / "none"), SCHEMA).read(), [])


def test_merge_upserts_rows_and_skips_duplicate_loads(spark, tmp_path):
    table = create_table(spark, tmp_path)
    assert table.merge(create_df(spark, SCHEMA, [("a", 1), (None, 2)]), LoadId("first"))
    assert table.merge(
        create_df(spark, SCHEMA, [("b", 5), (None, 1)]), LoadId("second")
    )
    reopened = create_table(spark, tmp_path)
    assert not reopened.merge(create_df(spark, SCHEMA, [("a", 1)]), LoadId("first"))

    expected = [("a", 1), ("b", 5), (None, 3)]
    assert_rows(reopened.read(), expected)
    assert "Exchange" not in get_physical_plan(reopened.read())
    assert_rows(
        spark.read.parquet(*reopened.versions.live_folders(), recursiveFileLookup=True),
        expected,
    )


def test_failed_write_preserves_table_and_can_be_retried(spark, tmp_path):
    table = create_table(spark, tmp_path)
    table.merge(create_df(spark, SCHEMA, [("a", 1)]), LoadId("first"))
    with pytest.raises(PySparkException):
        table.merge(create_failing_df(spark), LoadId("second"))
    assert_rows(table.read(), [("a", 1)])
    assert table.merge(create_df(spark, SCHEMA, [("a", 8)]), LoadId("second"))
    assert_rows(table.read(), [("a", 9)])


def test_interrupt_between_write_and_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = create_table(spark, tmp_path)
    table.merge(create_df(spark, SCHEMA, [("a", 1)]), LoadId("first"))
    monkeypatch.setattr(FileSystem, "publish", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.merge(create_df(spark, SCHEMA, [("a", 1)]), LoadId("second"))
    assert not table.holds(LoadId("second"))
    assert_rows(table.read(), [("a", 1)])


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = create_table(spark, tmp_path)
    table.merge(
        spark.range(5000).selectExpr("string(id) AS key", "1L AS n"), LoadId("large")
    )
    old_folders = table.versions.current().folders
    updates_df = create_df(spark, SCHEMA, [("7", 1)])
    [affected_partition] = table.partitions_of(updates_df)
    unaffected_folders = (
        tmp_path / old_folders[name]
        for name in old_folders.keys() - {affected_partition}
    )
    unaffected_files = {
        file: file.read_bytes()
        for folder in unaffected_folders
        for file in folder.iterdir()
    }
    for file in unaffected_files:
        file.write_bytes(b"made up damage, which any read would trip over")

    create_table(
        spark, tmp_path, partitioning=partition_by_hash("key", n_buckets=3)
    ).merge(updates_df, LoadId("late"))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert [
        name
        for name, folder in table.versions.current().folders.items()
        if folder != old_folders[name]
    ] == [affected_partition]
    assert_rows(table.read().filter("n > 1"), [("7", 2)])
    assert table.read().count() == 5000


def test_retention_deletes_old_versions_from_current_run_and_lists_those_from_earlier_runs(
    spark, tmp_path
):
    df = create_df(spark, SCHEMA, [("a", 1)])
    create_table(spark, tmp_path).merge(df, LoadId("earlier run"))
    table = create_table(spark, tmp_path, versions_kept=2)
    [previous_folder] = table.versions.live_folders()
    for batch_id in range(5):
        table.merge(df, LoadId("stream", batch_id))
    superseded = table.versions.superseded_folders()
    assert (
        Path(previous_folder).exists()
        and previous_folder in superseded
        and not {*superseded} & {*table.versions.live_folders()}
    )
    assert len(list(tmp_path.glob("write-*"))) == 3
    assert_rows(table.read(), [("a", 6)])


def test_append_log_skips_duplicate_batches_and_hides_uncommitted_writes(
    spark, tmp_path
):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    log.append(create_df(spark, SCHEMA, [("a", 1)]), LoadId("stream", 0))
    with pytest.raises(PySparkException):
        log.append(create_failing_df(spark), LoadId("stream", 1))
    assert not log.append(create_df(spark, SCHEMA, [("again", 1)]), LoadId("stream", 0))
    log.append(create_df(spark, SCHEMA, [("a", 1)]), LoadId("stream", 1))
    assert_rows(log.read(), [("a", 1), ("a", 1)])
