"""Warehouse tables: typed catalog tables, month partitions, buckets and row keys.

- A typed table is created from a data dictionary (name, type and comment per
  column) and loaded with ``INSERT OVERWRITE``, so loading again replaces rows.
- The month-partitioned table is written range-partitioned on (month, id) so
  each write task covers one or two months and a busy month is spread over
  several tasks; reads of selected months prune all other partitions.
- Bucketed tables hash rows by the join key into a fixed number of sorted
  buckets; two tables with equal bucket counts join with no exchange.
- The keyed table stores rows sorted by a row key whose leading salt spreads
  writes over 16 key ranges while keeping each (salt, city) range ordered by
  start time, so a city and time range is answered by 16 range scans that the
  Parquet reader serves from row-group statistics.
- The lookup table is sorted by id in small row groups, each with a Bloom
  filter of its ids, so that single ids are found without reading the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timestamps import format_timestamp, month_label
from blotter.session import table_dir


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if missing, located in a fresh folder of the warehouse."""
    if not spark.catalog.databaseExists(database):
        location = table_dir(spark, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {sql_string(location)}")


def dictionary_columns(dictionary: DataFrame, table: str) -> list[tuple[str, str, str | None]]:
    """(column_name, data_type, meaning) of ``table`` in position order.

    A data dictionary has one row per column, so it is fetched whole.
    """
    rows = (
        dictionary.where(F.col("table_name") == F.lit(table))
        .select("position", "column_name", "data_type", "meaning")
        .orderBy("position")
        .collect()
    )
    return [(r["column_name"], r["data_type"], r["meaning"]) for r in rows]


def create_typed_table(
    spark: SparkSession, database: str, table: str, columns: Sequence[tuple[str, str, str | None]]
) -> str:
    """Create ``database.table`` with the given names, types and comments.

    A table that has just these columns is kept. One with other columns, or
    the same in another order, is replaced in the catalog; its files stay
    where they are, since every table made here has a folder of its own.
    """
    ensure_database(spark, database)
    full = f"{_quote(database)}.{_quote(table)}"
    cols = ", ".join(
        f"{_quote(name)} {dtype}" + (f" COMMENT {sql_string(meaning)}" if meaning else "")
        for name, dtype, meaning in columns
    )
    if spark.catalog.tableExists(full):
        wanted = spark.sql(f"SELECT {', '.join(f'CAST(NULL AS {dtype})' for _, dtype, _ in columns)}").schema
        stored = [(f.name, f.dataType, f.metadata.get("comment")) for f in spark.table(full).schema]
        if stored == [(name, f.dataType, meaning or None) for (name, _, meaning), f in zip(columns, wanted)]:
            return full
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} has other columns, and dropping it would delete its files")
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet LOCATION {sql_string(table_dir(spark, table))}")
    return full


def load_typed_table(
    df: DataFrame,
    database: str,
    table: str,
    columns: Sequence[tuple[str, str, str | None]],
    converters: dict[str, Column] | None = None,
) -> DataFrame:
    """Create the table if needed and replace its rows with ``df``'s, cast to the dictionary types.

    ``converters`` overrides how a column is derived (for example text to a
    whole number); every other column is cast from the same-named column.
    """
    spark = df.sparkSession
    full = create_typed_table(spark, database, table, columns)
    converters = converters or {}
    projected = df.select(
        *[converters.get(name, F.col(_quote(name))).cast(dtype).alias(name) for name, dtype, _ in columns]
    )
    projected.write.insertInto(full, overwrite=True)
    return spark.table(full)


def write_month_partitioned(
    df: DataFrame, path: str, time_col: str = "start_date_time", key: str = "incident_id", partitions: int | None = None
) -> DataFrame:
    """Write ``df`` partitioned by ``start_month`` ('yyyy-MM' of ``time_col``; null in its own partition)."""
    spark = df.sparkSession
    count = [partitions] if partitions else []
    with_month = df.withColumn("start_month", month_label(time_col))
    (
        with_month.repartitionByRange(*count, "start_month", key)
        .write.mode("overwrite")
        .partitionBy("start_month")
        .parquet(path)
    )
    return with_month


def read_months(spark: SparkSession, path: str, schema, months: Sequence[str]) -> DataFrame:
    """Read only the partitions of ``months`` from a month-partitioned table."""
    return spark.read.schema(schema).parquet(path).where(F.col("start_month").isin(*months))


def write_bucketed(
    df: DataFrame, database: str, table: str, key: str, buckets: int
) -> DataFrame:
    """Save ``df`` as ``database.table`` bucketed and sorted by ``key`` into ``buckets`` buckets.

    Rows are first hash-partitioned by ``key`` into ``buckets`` partitions,
    the same hashing buckets use, so every task writes one file per bucket.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = f"{_quote(database)}.{_quote(table)}"
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .format("parquet")
        .saveAsTable(full)
    )
    return spark.table(full)


# Marker written for a missing row-key part; it sorts after digits and letters.
MISSING_PART = "~"
ROW_KEY_SEPARATOR = "|"
SALTS = "0123456789abcdef"


def row_key(id_col: str = "incident_id", city_col: str = "city", time_col: str = "start_date_time") -> Column:
    """salt|city|yyyyMMddHHmmss|zero-padded id, with '~' for a missing part.

    The salt is the first hex digit of the MD5 of the id's decimal text, so
    keys spread evenly over 16 ranges. Fixed-width times and ids make string
    order equal value order within a (salt, city) range.
    """
    id_text = F.col(id_col).cast("string")
    salt = F.when(F.col(id_col).isNull(), F.lit(MISSING_PART)).otherwise(F.substring(F.md5(id_text), 1, 1))
    city = F.coalesce(F.col(city_col), F.lit(MISSING_PART))
    start = F.coalesce(F.translate(format_timestamp(time_col), "- :", ""), F.lit(MISSING_PART))
    ident = F.coalesce(F.lpad(id_text, 19, "0"), F.lit(MISSING_PART))
    return F.concat_ws(ROW_KEY_SEPARATOR, salt, city, start, ident)


def write_keyed(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store ``df`` range-partitioned and sorted by ``row_key``."""
    count = [partitions] if partitions else []
    df.repartitionByRange(*count, "row_key").sortWithinPartitions("row_key").write.mode("overwrite").parquet(path)


def key_ranges(city: str, start: datetime, until: datetime) -> list[tuple[str, str]]:
    """The 16 half-open row-key ranges holding ``city``'s starts in [start, until)."""
    lo, hi = start.strftime("%Y%m%d%H%M%S"), until.strftime("%Y%m%d%H%M%S")
    sep = ROW_KEY_SEPARATOR
    return [(f"{s}{sep}{city}{sep}{lo}", f"{s}{sep}{city}{sep}{hi}") for s in SALTS]


def scan_key_ranges(keyed: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of the keyed table whose row_key lies in any of the half-open ``ranges``."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((F.col("row_key") >= F.lit(lo)) & (F.col("row_key") < F.lit(hi)))
    return keyed.where(cond)


# Row groups of the lookup table; one is the least that a lookup reads.
LOOKUP_GROUP_BYTES = 4 << 20
# Of longer lists, Spark only tells Parquet the smallest and the largest value.
PUSHED_LIST = 10


def write_lookup_table(df: DataFrame, path: str, key: str) -> None:
    """Store ``df`` so that ``find_by_key`` reads only the row groups that may hold a wanted ``key``."""
    (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .write.option(f"parquet.bloom.filter.enabled#{key}", True)
        .option("parquet.block.size", LOOKUP_GROUP_BYTES)
        .parquet(path)
    )


def find_by_key(stored: DataFrame, key: str, wanted: Sequence[int | None]) -> DataFrame:
    """The rows whose ``key`` is one of ``wanted``, a list short enough for a filter; null finds nothing."""
    values = sorted({value for value in wanted if value is not None})
    found = F.lit(False)
    for start in range(0, len(values), PUSHED_LIST):
        found |= F.col(key).isin(values[start : start + PUSHED_LIST])
    return stored.where(found)
