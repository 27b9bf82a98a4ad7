"""Spark session settings, the shared working folder of a job and intermediate tables in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting) and ANSI mode. Time values are zone-free
# (timestamp_ntz), so results do not depend on the session time zone.
# Scan splits and coalesced shuffle partitions aim at 256 MB, which fits a
# task's share of a typical executor with room to spill; the initial shuffle
# partition count should be set per cluster (see the README).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_WORK_FOLDER = "_blotter_work"


def build_session(app_name: str = "blotter", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is the session's checkpoint directory (``spark.checkpoint.dir``).
    Where it is unset, a local session uses a folder under the warehouse
    directory, and any other raises an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/{_WORK_FOLDER}"
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder of its own; use that one.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a lasting table or database, in the warehouse rather than among checkpoints."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The copy survives lost executors, ends the lineage, and has a known size,
    from which Spark decides whether a later join may broadcast it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
