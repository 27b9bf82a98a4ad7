"""CSV extracts: reading records in file order and writing clean CSV.

Reading keeps every value as text exactly as it is in the file after
unquoting (a doubled quote inside a quoted field reads as one quote), honours
line breaks inside quoted fields and fails on a record whose field count differs from the header's.
A quoted line break needs multi-line parsing, which reads each file whole in
one task; files are still read in parallel, and records are numbered from
their order within that task without moving them.

Extracts whose columns differ in order or number are grouped by header; each
group is read with its own columns, and values go where their header says.

Writing follows the cleaning job's conventions: a header line, no index
column, an empty field for null and for the empty string, ``True``/``False``
for booleans, ``yyyy-MM-dd HH:mm:ss`` times, quoting only where a field holds
a comma, quote or line break, and nothing trimmed.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampNTZType, TimestampType

from blotter.functions.text import snake_case
from blotter.functions.timestamps import format_timestamp, parse_clean_timestamp

FILE_NAME = "file_name"
RECORD_NO = "record_no"


def _text_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        # Field counts are only checked when the parser sees every column.
        .option("columnPruning", False)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header into text columns, plus file_name and record_no.

    Columns are named after the header in snake case. ``file_name`` is the
    file's name, or the ``file_name=<name>`` folder holding it when files are
    laid out by name; ``record_no`` is the 1-based record position in the
    file. Empty fields are null. A record with more or fewer fields than the
    header raises an error when read, and so does a file whose header differs
    from the others'.
    """
    df = _text_reader(spark, multiline).csv(path)
    header = [c for c in df.columns if c != FILE_NAME]
    names = [snake_case(c) for c in header]
    if FILE_NAME in df.columns:
        file_name = F.col(FILE_NAME).cast("string")
    else:
        file_name = F.col("_metadata.file_name")
    typed = df.select(
        file_name.alias(FILE_NAME),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *[F.when(F.col(f"`{c}`") == "", F.lit(None)).otherwise(F.col(f"`{c}`")).alias(n) for c, n in zip(header, names)],
    )
    numbered = _number_whole_files(typed) if multiline else _number_by_window(typed)
    return numbered.select(FILE_NAME, RECORD_NO, *names)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` grouped by their first line.

    Lines are only looked at where they lie, and each task sends one per file.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file"))).collect()
    return {header: [unquote(file) for file in files] for header, files in groups}


def read_csv_by_header(
    spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str] = (), multiline: bool = True
) -> DataFrame:
    """Read CSV files with differing headers into one table of text columns.

    Each value goes to the column that its own file's header names, in snake
    case. ``columns`` come first, then any others by name; where a file lacks
    a column, its records have null. A file that lacks a ``required`` column or
    names one twice raises an error at once, and a record with more or fewer
    fields than its header when it is read. Empty fields are null.
    """
    parts = []
    for header, files in sorted(files_by_header(spark, path).items()):
        df = _text_reader(spark, multiline).csv(files)
        # The parser makes repeated names unique, so they are taken from the header itself.
        names = [snake_case(name) for name in next(csv.reader([header.removeprefix("\ufeff")]))]
        if missing := set(required) - set(names):
            raise ValueError(f"{files[0]} lacks {', '.join(sorted(missing))}")
        if len(set(names)) < len(names):
            raise ValueError(f"{files[0]} names a column twice")
        parts.append(df.toDF(*names).replace("", None))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in columns))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    others = sorted(set(union.columns) - set(columns))
    known = [F.col(name) if name in union.columns else F.lit(None).cast("string").alias(name) for name in columns]
    return union.select(*known, *others)


def _number_by_window(typed: DataFrame) -> DataFrame:
    """Record numbers when files may be split: rows of a file name ordered by position."""
    w = Window.partitionBy(FILE_NAME).orderBy("_path", "_block", "_row")
    return typed.withColumn(RECORD_NO, F.row_number().over(w).cast("bigint"))


def _number_whole_files(typed: DataFrame) -> DataFrame:
    """Record numbers when every physical file is read whole, in order, by one task.

    Multi-line files are not split, so a file's rows are consecutive in its
    task with consecutive ``_row`` ids, and a row's place in its file is its
    id minus the file's first id. A file name laid out as several part files
    numbers on across them in path order. Only one row per physical file is
    aggregated and joined back (Spark broadcasts it when it is small), so no
    file's rows are shuffled or sorted.
    """
    per_path = typed.groupBy(FILE_NAME, "_path").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(FILE_NAME).orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_path.select(
        F.col("_path").alias("_shift_path"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    joined = typed.join(shifts, F.col("_path") == F.col("_shift_path"), "inner")
    return joined.withColumn(RECORD_NO, (F.col("_row") + F.col("_shift")).cast("bigint"))


def to_csv_text(df: DataFrame) -> DataFrame:
    """Render every column as text in the cleaning job's conventions."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            text = format_timestamp(c)
        elif isinstance(f.dataType, BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever is at ``path``."""
    (
        to_csv_text(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read written CSV back as text columns; empty fields are null."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.when(F.col(f"`{c}`") == "", F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_clean_csv(spark: SparkSession, path: str, types: dict[str, str], columns: Sequence[str]) -> DataFrame:
    """Read clean CSV back with its column types (times, booleans and numbers parsed)."""
    text = read_csv_text(spark, path)
    out = []
    for name in columns:
        dtype = types.get(name, "string")
        c = F.col(name)
        if dtype == "timestamp_ntz":
            value = parse_clean_timestamp(c)
        elif dtype == "boolean":
            value = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        else:
            value = c.cast(dtype)
        out.append(value.alias(name))
    return text.select(*out)
