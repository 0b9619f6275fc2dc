"""Safe table writes: snapshots, verified publication and replacement with a backup.

Every write goes to a staging folder next to its target first.  Only a complete,
verified staging copy is moved into place, so a failed job never leaves a target
half-written or empty, and a retried task never shows partial output.  Backups are
copies made by Spark itself (read and rewrite), which works for plain tables and for
the output of a streaming file sink alike, and runs in parallel on the executors.

File-system calls (exists, rename) go through the Hadoop ``FileSystem`` of the path,
so the same code serves local folders, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Name of a backup: this prefix followed by the run time as yyyyMMddHHmmss.
BACKUP_PREFIX = "dfparquet_backup_"


class TableWriteError(RuntimeError):
    """A table write could not be verified; the previous version is still in place."""


def run_stamp(run_time: _dt.datetime) -> str:
    """Run time -> ``yyyyMMddHHmmss`` (UTC when the time carries a zone)."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(_dt.timezone.utc)
    return run_time.strftime("%Y%m%d%H%M%S")


def backup_path(backup_dir: str, run_time: _dt.datetime) -> str:
    """``<backup_dir>/dfparquet_backup_<yyyyMMddHHmmss>`` for a run time."""
    return f"{backup_dir.rstrip('/')}/{BACKUP_PREFIX}{run_stamp(run_time)}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = _fs(spark, src)
    parent = _jvm_path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise TableWriteError(f"could not move {src} to {dst}")


def move_in(spark: SparkSession, staging: str, target: str) -> None:
    """Move a complete folder or file to its free name."""
    if path_exists(spark, target):
        raise TableWriteError(f"{target} already exists")
    _rename(spark, staging, target)


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that start with ``prefix``, sorted; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    names = [s.getPath().getName() for s in _fs(spark, path).listStatus(_jvm_path(spark, path))]
    return sorted(n for n in names if n.startswith(prefix))


class OwnFolders:
    """Folders that this run has made, to be deleted once newer ones have replaced them.

    The last ``keep`` replaced sets stay for readers that still use them.  Folders of earlier
    runs are never touched.
    """

    def __init__(self, spark: SparkSession, keep: int):
        self.spark, self.keep = spark, keep
        self.made: set[str] = set()
        self.replaced: list[list[str]] = []

    def replace(self, old: list[str], new: list[str]) -> None:
        """``new`` were made just now and take the place of ``old``."""
        self.made.update(new)
        self.replaced.append([path for path in old if path in self.made])
        while len(self.replaced) > self.keep:
            for path in self.replaced.pop(0):
                _fs(self.spark, path).delete(_jvm_path(self.spark, path), True)
                self.made.discard(path)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (the file sizes for a plain scan); used for sizing only."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file (never replacing an existing one)."""
    out = _fs(spark, path).create(_jvm_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    jvm = spark.sparkContext._jvm
    stream = _fs(spark, path).open(_jvm_path(spark, path))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def store_skipped(skipped: DataFrame, path: str) -> int:
    """Write the files that a job skipped, each with its cause, as a new table; says how many there are and where."""
    skipped.write.parquet(path)
    count = skipped.sparkSession.read.schema(skipped.schema).parquet(path).count()
    print(f"{count} files skipped; each is listed with its cause in {path}")
    return count


def _staging_path(target: str) -> str:
    return f"{target.rstrip('/')}._staging_{uuid.uuid4().hex}"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the cluster's shared checkpoint folder.

    The shared folder is ``spark.checkpoint.dir`` of the session.  Only a local-mode
    session without that setting gets a private temporary folder (as in tests).
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a private folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="loanlake-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For small intermediate tables used several times in one plan (per-file facts):
    later uses read the checkpoint files instead of rescanning the inputs, and a lost
    executor does not force a recomputation from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a Parquet table of its own work folder, and read back.

    For large intermediate tables: later uses read only the columns and row groups they need.
    """
    df.write.parquet(path := work_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_staged(df: DataFrame, target: str, partition_by: list[str] | None = None):
    """Write ``df`` to a staging folder beside ``target``; return (staging path, rows written)."""
    staging = _staging_path(target)
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging, int(obs.get["rows"])


def _verify(spark: SparkSession, staging: str, rows_written: int) -> int:
    rows_read = spark.read.parquet(staging).count()
    if rows_read != rows_written:
        raise TableWriteError(
            f"staging copy {staging} holds {rows_read} rows, {rows_written} were written"
        )
    return rows_read


def snapshot_table(spark: SparkSession, source: str, backup_dir: str, run_time: _dt.datetime) -> str:
    """Copy the table at ``source`` to ``<backup_dir>/dfparquet_backup_<yyyyMMddHHmmss>``.

    The source is left unchanged.  An existing backup name is refused rather than
    overwritten.  Returns the backup path.
    """
    dest = backup_path(backup_dir, run_time)
    if path_exists(spark, dest):
        raise FileExistsError(f"backup {dest} already exists")
    df = spark.read.option("ignoreMissingFiles", "false").parquet(source)
    staging, written = _write_staged(df, dest)
    _verify(spark, staging, written)
    _rename(spark, staging, dest)
    return dest


def overwrite_with_backup(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    backup_dir: str,
    run_time: _dt.datetime,
    partition_by: list[str] | None = None,
) -> str | None:
    """Replace the table at ``target`` by ``df``, keeping the previous version as a backup.

    The new version is written and verified in staging first.  If a previous version
    exists it is moved to ``<backup_dir>/dfparquet_backup_<run time>`` and the staging
    copy moved in; should that second move fail, the previous version is moved back.
    The first run makes no backup.  Returns the backup path, or None when there was no
    previous version.  ``df`` may read ``target`` itself: it is fully written before the
    previous version moves.
    """
    return _replace(spark, df, target, backup_dir, run_time, partition_by)[0]


def publish_verified(
    spark: SparkSession, df: DataFrame, target: str, backup_dir: str, run_time: _dt.datetime
) -> tuple[int, int]:
    """Write ``df`` as the table at ``target`` after checking the written row count.

    The rows are counted while they are written and again when the staging copy is
    read back; only if both agree does the staging copy replace the target (the
    previous version, if any, becomes a backup as in :func:`overwrite_with_backup`).
    Returns (rows written, rows read back).  On a mismatch :class:`TableWriteError`
    is raised and the previous table stays in place.
    """
    _, written, read_back = _replace(spark, df, target, backup_dir, run_time, None)
    return written, read_back


def roll_back(spark: SparkSession, target: str, backup_dir: str, run_time: _dt.datetime, backup: _dt.datetime | None = None) -> str:
    """Put a backup back in place of the table at ``target``: the latest, or the one of run time ``backup``.

    The replaced version becomes a backup of ``run_time``, so that a later rollback can undo
    this one.  The backup is copied and verified first and stays where it is; without a
    complete one the table is left alone.  Returns the path of the replaced version.
    """
    names = [name for name in folder_names(spark, backup_dir, BACKUP_PREFIX) if name[len(BACKUP_PREFIX) :].isdigit()]
    complete = [name for name in names if path_exists(spark, f"{backup_dir.rstrip('/')}/{name}/_SUCCESS")]
    wanted = [name for name in complete if backup is None or name == BACKUP_PREFIX + run_stamp(backup)]
    if not wanted:
        raise FileNotFoundError(f"no complete backup {'' if backup is None else run_stamp(backup) + ' '}in {backup_dir}")
    version = spark.read.parquet(f"{backup_dir.rstrip('/')}/{wanted[-1]}")
    return overwrite_with_backup(spark, version, target, backup_dir, run_time)


def _replace(spark, df, target, backup_dir, run_time, partition_by):
    dest = backup_path(backup_dir, run_time)
    if path_exists(spark, dest):
        raise FileExistsError(f"backup {dest} already exists")
    staging, written = _write_staged(df, target, partition_by)
    read_back = _verify(spark, staging, written)
    if not path_exists(spark, target):
        _rename(spark, staging, target)
        return None, written, read_back
    _rename(spark, target, dest)
    try:
        _rename(spark, staging, target)
    except Exception:
        _rename(spark, dest, target)
        raise
    return dest, written, read_back
