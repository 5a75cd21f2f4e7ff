"""Tests for versioned tables, journals, upserts, scratch storage and JSON documents."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from ringledger.storage import documents
from ringledger.storage.filesystem import Journal
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.scratch import materialize, materialized, shared_folder
from tests.compare import assert_same_rows, settings
from tests.faults import stopping_at

JANUARY, FEBRUARY, MARCH = (date(2023, month, 15) for month in (1, 2, 3))


def test_failed_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    with stopping_at("numbers"):
        table.replace(spark.range(9))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("no")).otherwise(1)
    )
    with pytest.raises(Exception, match="no"):
        table.replace(failing_df.toDF("id"))
    assert_same_rows(table.read(), [(0,), (1,)])
    assert not set(table.superseded_folders(keep_versions=1)) & set(table.paths())


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = table.paths()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])
    assert table.superseded_folders(keep_versions=2) == []
    assert table.superseded_folders(keep_versions=1) == old_folders


def test_month_partitions_are_replaced_and_read_independently(spark, warehouse):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "day date, value int")

    table = warehouse.table("days")
    table.replace(
        make_df((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3), (None, 4)), by_month="day"
    )
    table.replace_months(make_df((FEBRUARY, 20)), [FEBRUARY, MARCH], by_month="day")
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 20), (None, 4)])
    assert all(
        "month=2023-01-01" in path for path in table.read(months=[JANUARY]).inputFiles()
    )
    assert table.read(months=[MARCH]).count() == 0


def test_compaction_preserves_rows_and_batch_metadata(spark, warehouse):
    table = warehouse.table("days")
    df = spark.createDataFrame([(JANUARY,), (FEBRUARY,)], "day date")
    for batch in range(3):
        table.append(df, by_month="day", batch=batch)
    table.compact([JANUARY])
    assert len(table.paths()) == 1 + 3
    table.compact()
    assert len(table.paths()) == 2 and table.manifest().notes == {"batch": 2}
    assert_same_rows(table.read(months=[FEBRUARY]), [(FEBRUARY,)] * 3)


def test_journal_returns_latest_entry(warehouse):
    journal = Journal(warehouse.location / "journal")
    assert journal.latest() is None
    for number in range(1, 20):
        assert journal.append({"number": number}) == number
        assert journal.latest() == {"number": number}


def test_rejects_writes_that_would_corrupt_table(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="by month"):
        table.read(months=[JANUARY])
    journal = Journal(warehouse.location / "journal")
    journal.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.read(journal.last_number()) == {"writer": "first"}


def test_append_compaction_limits_folder_count(spark, warehouse):
    table = warehouse.table("numbers")
    for number in range(9):
        table.append(spark.range(number, number + 1, numPartitions=1))
        table.compact_appends(fan_in=2)
        assert len(table.paths()) == (number + 1).bit_count()
    assert_same_rows(table.read(), spark.range(9))


def test_upsert_replaces_all_rows_for_key_and_compacts(spark, warehouse):
    keyed, expected = (
        KeyedTable(warehouse.table("keyed"), ["key"], "key % 2", compact_after=2),
        {},
    )
    for batch in ({1: "ab", None: "c"}, {1: "d", 2: "e"}, {None: "fg"}, {}, {2: "h"}):
        rows = [(key, value) for key, values in batch.items() for value in values]
        keyed.upsert(spark.createDataFrame(rows, "key int, value string"))
        expected |= batch
        assert_same_rows(
            keyed.read(), [(k, v) for k, values in expected.items() for v in values]
        )
        assert not keyed.table.manifest().crowded_folders(3)


def test_key_lookup_prunes_partitions(spark, warehouse):
    KeyedTable(warehouse.table("keyed"), ["id"], "0").upsert(spark.range(30))
    keyed = KeyedTable(warehouse.table("keyed"), ["id"], "id DIV 10")
    assert_same_rows(keyed.rows_for(spark.range(12, 14)), [(12,), (13,)])
    keyed.upsert(spark.range(25, 40))
    matched_df = keyed.rows_for(spark.range(12, 14))
    assert_same_rows(matched_df, [(12,), (13,)])
    assert all("/part=1/" in path for path in matched_df.inputFiles())
    assert_same_rows(keyed.read(), spark.range(40))


def test_scratch_uses_shared_folder_and_context_manager_cleans_up(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())
    with materialized(spark.range(3)) as df:
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert df.count() == 3 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_cluster_without_shared_filesystem_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)


def test_document_write_overwrites_file_and_supports_multiple_partitions(
    spark, warehouse
):
    target = warehouse.location / "lookup.json"
    pairs = spark.createDataFrame(
        [(2, 'é"'), (1, "a"), (3, None)], "key int, value string"
    )
    documents.write_flat_object(pairs.filter("key = 1"), "key", "value", target)
    documents.write_flat_object(pairs, "key", "value", target)
    assert json.loads(Path(target.path).read_bytes()) == {"1": "a", "2": 'é"'}
    large_df = spark.range(50_000).select(
        "id", nullif(col("id") % 7, lit(0)).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        documents.write_flat_object(large_df, "id", "value", target)
    entries = json.loads(Path(target.path).read_bytes(), object_pairs_hook=list)
    assert entries == [(str(i), i % 7) for i in range(50_000) if i % 7]
