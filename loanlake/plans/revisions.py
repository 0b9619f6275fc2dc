"""Publishing activity in which a re-issued report replaces the earlier figures of a school and quarter."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.storage import materialize, overwrite_with_backup, path_exists, work_folder
from loanlake.plans.reports import _CLEAN_TEXT_SQL, _PUBLISHED_COLUMNS, _PUBLISHED_SQL, CELLS, DEFAULT_RUN_TIME, FILES, consolidate
from loanlake.sources.tables import read_parquet, read_table
from loanlake.sources.workbooks import ID_COLUMN, PERIOD_COLUMNS, clean_reports, valid_facts, workbook_facts

REPLACED_BY = "replaced_by"


def mark_replaced(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``replaced_by``: the workbook whose figures stand in place of this row's, NULL for rows that count.

    Of the workbooks that report an identifier and quarter, the one modified last counts, and
    of equally old ones the last by path.  Rows without an identifier or quarter always count.
    """
    pair = [ID_COLUMN, PERIOD_COLUMNS[0]]
    keyed = F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()
    reports = typed.where(keyed).select("path", *pair).distinct().join(files.select("path", "modified"), "path")
    latest = reports.groupBy(*pair).agg(F.max(F.struct("modified", "path"))["path"].alias("_latest"))
    replaced = F.when(F.col("_latest") != F.col("path"), F.col("_latest")).alias(REPLACED_BY)
    judged = typed.where(keyed).join(latest, pair).select(*typed.columns, replaced)
    return judged.union(typed.where(~keyed).withColumn(REPLACED_BY, F.lit(None).cast("string")))


def run_revisions(
    spark: SparkSession, files: DataFrame, cells: DataFrame, target: str, replaced: str, backup_dir: str, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Replace the activity table at ``target`` by the figures that count, and the table at ``replaced`` by the others.

    Replaced rows keep their workbook's path beside that of the one that replaced them.
    Previous versions become backups.  With no valid workbook both tables are left alone.
    Returns the activity table as read back, or an empty one where none was ever published.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    facts = materialize(workbook_facts(files, cells))
    marked = mark_replaced(clean_reports(files, cells, facts), files)
    if valid_facts(facts).limit(1).count() == 0:
        print("no valid report workbook found; the activity table is left unchanged")
        return read_parquet(spark, target) if path_exists(spark, target) else consolidate(marked.drop(REPLACED_BY), run_time)
    marked = materialize(marked)
    overwrite_with_backup(spark, marked.where(F.col(REPLACED_BY).isNotNull()), replaced, f"{backup_dir}/replaced", run_time)
    counted = marked.where(F.col(REPLACED_BY).isNull()).drop(REPLACED_BY)
    overwrite_with_backup(spark, consolidate(counted, run_time), target, f"{backup_dir}/activity", run_time)
    return read_parquet(spark, target)


def apply_report_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the revised activity of a table folder's workbooks into a fresh work folder."""
    work = work_folder(spark, "apply_report_revisions")
    files, cells = read_table(spark, folder, FILES), read_table(spark, folder, CELLS)
    return run_revisions(spark, files, cells, f"{work}/dfparquet", f"{work}/replaced", f"{work}/backup", DEFAULT_RUN_TIME)


REVISED_ACTIVITY_SQL = f"""
WITH {_CLEAN_TEXT_SQL}, {_PUBLISHED_SQL},
latest AS (SELECT raw_id, quarter_start, path FROM pub JOIN report_files USING (path)
           QUALIFY row_number() OVER (PARTITION BY raw_id, quarter_start ORDER BY modified DESC, path DESC) = 1)
SELECT DISTINCT {", ".join(f"pub.{c}" for c in _PUBLISHED_COLUMNS)}, '2024-11-19 22:00:00' AS load_stamp
FROM pub LEFT JOIN latest USING (raw_id, quarter_start)
WHERE raw_id IS NULL OR quarter_start IS NULL OR latest.path = pub.path
"""
