"""Input tables stored as one Parquet data set per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read every row and column of ``database.name`` from the catalog."""
    return spark.table(f"`{database}`.`{name}`")
