"""Table writes: snapshots, replacement with backups, verified publication, failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlake.operators.storage import overwrite_with_backup, publish_verified, roll_back, snapshot_table

T1 = dt.datetime(2024, 11, 19, 22, 0, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 11, 20, 22, 0, 0, tzinfo=dt.timezone.utc)


def _table(spark, n, tag):
    return spark.range(n).select(F.col("id"), F.lit(tag).alias("tag"))


def test_first_run_has_no_backup_and_second_keeps_the_first(spark, scratch):
    target, backups = f"{scratch}/t", f"{scratch}/b"
    assert overwrite_with_backup(spark, _table(spark, 5, "v1"), target, backups, T1) is None
    backup = overwrite_with_backup(spark, _table(spark, 3, "v2"), target, backups, T2)
    assert backup.endswith("/dfparquet_backup_20241120220000")
    assert sorted(r["tag"] for r in spark.read.parquet(target).collect()) == ["v2"] * 3
    assert sorted(r["tag"] for r in spark.read.parquet(backup).collect()) == ["v1"] * 5


def test_failed_write_leaves_the_previous_version(spark, scratch):
    target, backups = f"{scratch}/t", f"{scratch}/b"
    overwrite_with_backup(spark, _table(spark, 4, "v1"), target, backups, T1)
    failing = spark.range(10).select(F.col("id"), F.assert_true(F.col("id") < 5).cast("string").alias("tag"))
    with pytest.raises(Exception):
        overwrite_with_backup(spark, failing, target, backups, T2)
    assert spark.read.parquet(target).count() == 4


def test_a_version_may_read_its_own_target(spark, scratch):
    target, backups = f"{scratch}/t", f"{scratch}/b"
    overwrite_with_backup(spark, _table(spark, 4, "v1"), target, backups, T1)
    grown = spark.read.parquet(target).unionByName(spark.read.parquet(target))
    overwrite_with_backup(spark, grown, target, backups, T2)
    assert spark.read.parquet(target).count() == 8


def test_snapshot_copies_and_refuses_an_existing_name(spark, scratch):
    source = f"{scratch}/src"
    _table(spark, 7, "x").write.parquet(source)
    dest = snapshot_table(spark, source, f"{scratch}/b", T1)
    assert dest.endswith("dfparquet_backup_20241119220000")
    assert spark.read.parquet(dest).count() == 7 and spark.read.parquet(source).count() == 7
    with pytest.raises(FileExistsError):
        snapshot_table(spark, source, f"{scratch}/b", T1)


def test_publish_verified_counts(spark, scratch):
    written, read_back = publish_verified(spark, _table(spark, 9, "x"), f"{scratch}/t", f"{scratch}/b", T1)
    assert written == read_back == 9


def test_failed_verification_keeps_the_previous_table(spark, scratch, monkeypatch):
    from loanlake.operators import storage

    target, backups = f"{scratch}/t", f"{scratch}/b"
    publish_verified(spark, _table(spark, 4, "v1"), target, backups, T1)

    def disagree(spark_, staging, rows_written):
        raise storage.TableWriteError(f"staging copy {staging} does not hold {rows_written} rows")

    # Stands in for a storage layer that lost rows between writing and reading back.
    monkeypatch.setattr(storage, "_verify", disagree)
    with pytest.raises(storage.TableWriteError):
        publish_verified(spark, _table(spark, 9, "v2"), target, backups, T2)
    assert sorted(r["tag"] for r in spark.read.parquet(target).collect()) == ["v1"] * 4
    assert not os.path.exists(f"{backups}/dfparquet_backup_20241120220000")


def test_rollback_and_its_own_rollback(spark, scratch):
    target, backups = f"{scratch}/t", f"{scratch}/b"
    tags = lambda: {r["tag"] for r in spark.read.parquet(target).collect()}
    for day, tag in enumerate(["v1", "v2", "v3"]):
        overwrite_with_backup(spark, _table(spark, 3, tag), target, backups, T1 + dt.timedelta(days=day))
    os.makedirs(f"{backups}/dfparquet_backup_20991231000000")  # left by a copy that failed
    replaced = roll_back(spark, target, backups, T1 + dt.timedelta(days=5))
    assert tags() == {"v2"} and {r["tag"] for r in spark.read.parquet(replaced).collect()} == {"v3"}
    roll_back(spark, target, backups, T1 + dt.timedelta(days=6))
    assert tags() == {"v3"}
    roll_back(spark, target, backups, T1 + dt.timedelta(days=7), backup=T2)
    assert tags() == {"v1"}
    with pytest.raises(FileNotFoundError):
        roll_back(spark, target, backups, T1 + dt.timedelta(days=8), backup=T1)
    assert tags() == {"v1"}
