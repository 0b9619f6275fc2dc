"""Workbook folders as a Spark source: ``spark.read.format("workbooks").load(folder)``.

Each partition decodes a group of files.  Filters on ``path`` are applied to the folder's
listing, so only the files they select are opened.  Folders are read through pyarrow's
file systems: local or mounted paths, and URIs that pyarrow knows (``hdfs://``, ``s3://``, ``gs://``).

Options: ``pattern``, a regular expression for the paths below the folder, and ``groupBytes``,
about how many bytes of files one partition takes.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringContains, StringEndsWith, StringStartsWith

from loanlake.sources import xlsx

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Workbooks directly in the folder; the case of the extension counts.
WORKBOOKS = r"^[^/]*\.(xls|xlsx)$"
GROUP_BYTES = 32 << 20

_TESTS = {
    EqualTo: lambda path, value: path == value,
    In: lambda path, value: path in value,
    StringStartsWith: lambda path, value: path.startswith(value),
    StringEndsWith: lambda path, value: path.endswith(value),
    StringContains: lambda path, value: value in path,
}


class Files(InputPartition):
    """Workbooks that one task decodes: paths below the folder."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WorkbookReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"].rstrip("/")
        self.pattern = options.get("pattern", WORKBOOKS)
        self.group_bytes = int(options.get("groupbytes", GROUP_BYTES))
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute == ("path",):
                self.wanted.append(f)
            else:
                yield f

    def _selects(self, path: str) -> bool:
        return bool(re.search(self.pattern, path)) and all(_TESTS[type(f)](path, f.value) for f in self.wanted)

    def partitions(self) -> list[Files]:
        system, root = fs.FileSystem.from_uri(self.folder)
        listed = system.get_file_info(fs.FileSelector(root, recursive=True))
        found = sorted((f.path[len(root.rstrip("/")) + 1 :], f.size) for f in listed if f.type == fs.FileType.File)
        groups, size = [[]], 0
        for path, length in found:
            if self._selects(path):
                if groups[-1] and size + length > self.group_bytes:
                    groups.append([])
                    size = 0
                groups[-1].append(path)
                size += length
        return [Files(paths) for paths in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(self.folder)
        for path in partition.paths:
            with system.open_input_file(f"{root}/{path}") as file:
                content = file.read()
            yield from xlsx._decode_file(path, content)


class WorkbookSource(DataSource):
    """Sheet rows of all workbooks; a file that can't be decoded gives one row with its ``error``."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return xlsx.DECODED_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options)


def read_workbooks(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """The folder's workbooks as decoded rows: path, sheet, sheet_no, row_no, cells and error."""
    spark.dataSource.register(WorkbookSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("workbooks").options(**options).load(folder)


def filled_rows(decoded: DataFrame) -> DataFrame:
    """(path, sheet, row_no, cells) of the rows with a cell that isn't blank, up to the last such cell; blank cells are NULL."""
    last = F.array_max(F.transform("cells", lambda c, i: F.when(c != "", i + 1)))
    cells = F.transform(F.slice("cells", F.lit(1), last), lambda c: F.nullif(c, F.lit("")))
    return decoded.where(F.col("error").isNull() & last.isNotNull()).select("path", "sheet", "row_no", cells.alias("cells"))
