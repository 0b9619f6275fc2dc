"""Table layouts of the loan-activity and school-directory pipeline.

Everything here is data: program and measure names, the header mapping of the
quarterly report workbooks, the directory message schema and the columns of the
published tables.  Operators take these as arguments so that a different report
layout is a different preset, not different code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Loan programs, in the order their five measure columns repeat across a report header.
PROGRAMS = ("subsidized", "unsubsidized", "stafford", "plus")

# Raw report header of each measure, with the measure part of the target column name.
MEASURE_HEADERS = (
    ("Recipients", "recipients"),
    ("# of Loans Originated", "number_of_loans_originated"),
    ("$ of Loans Originated", "amount_of_loans_originated"),
    ("# of Disbursements", "number_of_disbursements"),
    ("$ of Disbursements", "amount_of_disbursements"),
)

# Measures holding US dollars; the other measures are whole counts.
AMOUNT_MEASURES = ("amount_of_loans_originated", "amount_of_disbursements")
COUNT_MEASURES = ("recipients", "number_of_loans_originated", "number_of_disbursements")

# Order of the five measures of one program in the published activity table.
MEASURE_ORDER = (
    "recipients",
    "number_of_loans_originated",
    "amount_of_loans_originated",
    "number_of_disbursements",
    "amount_of_disbursements",
)

# Header cell that names the school identifier; a report without it cannot be loaded.
ID_HEADER = "OPE ID"
# Sheet of a report workbook that holds the quarterly rows.
REPORT_SHEET = "Quarterly Activity"
# Sheet rows: the header row, the first data row and the preamble rows searched for the period.
HEADER_ROW = 6
FIRST_DATA_ROW = 7
PERIOD_ROWS = (2, 6)

# Accepted workbook extensions (case-sensitive) and the folder pattern of a landing batch.
WORKBOOK_EXTENSIONS = ("xls", "xlsx")
LANDING_FOLDER_PATTERN = r"^landing/ffel/[^/]+/"
# A raw folder given to a job: workbooks directly in it, or in landing batches below it.
RAW_FOLDER_PATTERN = r"^(landing/ffel/[^/]+/)?"


def measure_column(program: str, measure: str) -> str:
    """Target column name of one measure of one program, e.g. ffel_plus_recipients."""
    return f"ffel_{program}_{measure}"


def header_mapping() -> dict[str, str]:
    """Disambiguated report header -> cleaned column name.

    Repeated headers are numbered left to right (``Recipients``, ``Recipients.1``, ...),
    so the occurrence number decides the program.
    """
    mapping = {"School": "SchoolName"}
    for n, program in enumerate(PROGRAMS):
        suffix = "" if n == 0 else f".{n}"
        for header, measure in MEASURE_HEADERS:
            mapping[header + suffix] = measure_column(program, measure)
    return mapping


def measure_columns() -> list[str]:
    """The 20 measure columns in published-table order."""
    return [measure_column(p, m) for p in PROGRAMS for m in MEASURE_ORDER]


def amount_columns() -> list[str]:
    """The eight dollar columns."""
    return [measure_column(p, m) for p in PROGRAMS for m in AMOUNT_MEASURES]


def originated_columns() -> list[str]:
    """Originated amount of each program."""
    return [measure_column(p, "amount_of_loans_originated") for p in PROGRAMS]


def disbursed_columns() -> list[str]:
    """Disbursed amount of each program."""
    return [measure_column(p, "amount_of_disbursements") for p in PROGRAMS]


# Published activity table (one row per school, quarter and load, not unique).
ACTIVITY_COLUMNS = (
    ["ope_id", "school_name", "state", "zip_code", "school_type"]
    + measure_columns()
    + ["quarter_start", "quarter_end", "load_stamp"]
)

# Directory fields carried by a message, in message order.
DIRECTORY_FIELDS = ("SchoolCode", "SchoolName", "Address", "City", "StateCode", "ZipCode", "Country")

# JSON message of the directory topic; every field is optional.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in DIRECTORY_FIELDS]
    + [T.StructField("timestamp", T.DoubleType(), True)]
)

# Landed directory table: the message fields plus the send time as a timestamp.
LANDED_COLUMNS = list(DIRECTORY_FIELDS) + ["timestamp", "event_time"]

# Directory columns added to each activity row by the enrichment join.
ENRICH_COLUMNS = ("Address", "City", "StateCode", "SchoolCode")

# Broker record envelope, as a Kafka source delivers it and as the file transport stores it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Header of the directory workbooks (first sheet, row 1).
DIRECTORY_HEADER = (
    "SchoolCode",
    "SchoolName",
    "Address",
    "City",
    "StateCode",
    "ZipCode",
    "Province",
    "Country",
    "PostalCode",
)

# Decoded workbook cells: one row per sheet row.
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("sheet", T.StringType(), True),
        T.StructField("row_no", T.IntegerType(), True),
        T.StructField("cells", T.ArrayType(T.StringType(), True), True),
    ]
)
