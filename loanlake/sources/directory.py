"""Directory workbooks (first sheet, header in row 1) as a text table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.layouts import DIRECTORY_HEADER
from loanlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, fits_broadcast


def directory_rows(cells: DataFrame, columns=DIRECTORY_HEADER) -> DataFrame:
    """Data rows of every directory workbook, cell i under header i, all text.

    Columns are matched to the header of their own workbook by name, so workbooks with
    reordered or missing columns still line up; a missing cell is NULL.  Repeated rows
    are kept and header rows excluded.  Identifiers and ZIP codes stay text, so their
    leading zeros survive.
    """
    header = cells.where(F.col("row_no") == 1).select("path", F.col("cells").alias("header")).dropDuplicates(["path"])
    body = cells.where(F.col("row_no") > 1)
    if fits_broadcast(header, DEFAULT_BROADCAST_MAX_ROWS):
        header = F.broadcast(header)
    joined = body.join(header, "path")
    return joined.select(
        *[
            F.when(
                F.array_position("header", F.lit(c)) > 0,
                F.try_element_at("cells", F.array_position("header", F.lit(c)).cast("int")),
            ).alias(c)
            for c in columns
        ]
    )


CONVERT_DIRECTORY_SQL = (
    "WITH h AS (SELECT DISTINCT path, cells AS header FROM directory_cells WHERE row_no = 1) SELECT "
    + ", ".join(
        f"CASE WHEN list_position(h.header, '{c}') > 0 THEN d.cells[list_position(h.header, '{c}')] END AS {c}"
        for c in DIRECTORY_HEADER
    )
    + " FROM directory_cells d JOIN h USING (path) WHERE d.row_no > 1"
)
