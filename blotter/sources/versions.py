"""Versioned result tables with a publication log.

Each analysis result is stored in a catalog table named after the analysis,
partitioned by ``version_id``. A run writes its rows into the partition of a
new version first and appends the log row (version_id, analysis_name,
row_count, created_at, note) only afterwards. Readers join results to the
log, so a partition whose write has not been logged is never visible.

Nothing that is logged is ever overwritten. The log table points to a folder,
which only grows by whole rows. To replace a log row, a retry writes a whole
new log beside it and then points the table there; the rows of a logged version
are replaced in the same way. A retry that stops at any step thus leaves every
log row in place, and can simply be repeated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.session import table_dir
from blotter.sources.warehouse import ensure_database, sql_string

LOG_TABLE = "analysis_version"
LOG_SCHEMA = "version_id BIGINT, analysis_name STRING, row_count BIGINT, created_at TIMESTAMP_NTZ, note STRING"
LOG_COLUMNS = ("version_id", "analysis_name", "row_count", "created_at", "note")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def log_table(database: str) -> str:
    return f"{_check_name(database)}.{LOG_TABLE}"


def create_log(spark: SparkSession, database: str, seed: DataFrame | None = None) -> str:
    """Create the publication log if missing; an empty new log takes the rows of ``seed``."""
    ensure_database(spark, database)
    table = log_table(database)
    location = sql_string(table_dir(spark, LOG_TABLE))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LOG_SCHEMA}) USING parquet LOCATION {location}")
    if seed is not None and spark.table(table).isEmpty():
        seed.select(*LOG_COLUMNS).write.insertInto(table)
    return table


def replace_log(spark: SparkSession, database: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole log, by one change of the folder that the table points to."""
    folder = table_dir(spark, LOG_TABLE)
    rows.select(*LOG_COLUMNS).write.parquet(folder)
    spark.sql(f"ALTER TABLE {log_table(database)} SET LOCATION {sql_string(folder)}")


def next_version(spark: SparkSession, database: str) -> int:
    """One more than the largest logged version id (1 for an empty log)."""
    top = spark.table(log_table(database)).agg(F.max("version_id")).first()[0]
    return int(top or 0) + 1


def _timestamp_literal(ts: datetime) -> str:
    return f"TIMESTAMP_NTZ '{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def result_table_statements(
    database: str, name: str, version: int, source_view: str, created_at: datetime
) -> list[str]:
    """SQL that stores ``source_view`` as version ``version`` of ``name`` and then logs it."""
    table = f"{_check_name(database)}.{_check_name(name)}"
    log = log_table(database)
    return [
        f"INSERT OVERWRITE TABLE {table} PARTITION (version_id = {int(version)}) SELECT * FROM {source_view}",
        f"INSERT INTO {log} SELECT {int(version)}, '{name}', stored, {_timestamp_literal(created_at)}, "
        f"CAST(NULL AS STRING) FROM (SELECT count(*) AS stored FROM {table} WHERE version_id = {int(version)}) "
        f"WHERE NOT EXISTS (SELECT 1 FROM {log} WHERE version_id = {int(version)})",
    ]


def create_result_table(spark: SparkSession, database: str, name: str, result: DataFrame) -> str:
    """Create the result table of ``name``, partitioned by version_id, if missing."""
    ensure_database(spark, database)
    table = f"{_check_name(database)}.{_check_name(name)}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, version_id BIGINT) USING parquet PARTITIONED BY (version_id)")
    return table


def publish(
    spark: SparkSession,
    result: DataFrame,
    database: str,
    name: str,
    created_at: datetime,
    version: int | None = None,
) -> int:
    """Store ``result`` under a new (or the given) version of ``name`` and log it; returns the version.

    Passing ``version`` retries a publication: its rows and its log entry are
    replaced, and readers see either the old result or the new one.
    """
    create_result_table(spark, database, name, result)
    if version is not None and not _logged(spark, database, version).isEmpty():
        _republish(spark, result, database, name, created_at, version)
        return version
    version = version or next_version(spark, database)
    view = f"_publish_{_check_name(name)}_{int(version)}"
    result.createOrReplaceTempView(view)
    try:
        for statement in result_table_statements(database, name, version, view, created_at):
            spark.sql(statement)
    finally:
        spark.catalog.dropTempView(view)
    return version


def _logged(spark: SparkSession, database: str, version: int) -> DataFrame:
    return spark.table(log_table(database)).where(F.col("version_id") == version)


def _republish(
    spark: SparkSession, result: DataFrame, database: str, name: str, created_at: datetime, version: int
) -> None:
    """Write the new rows and the new log aside, then point the tables to them."""
    folder = table_dir(spark, f"{name}-{version}")
    result.write.parquet(folder)
    stored = spark.read.schema(result.schema).parquet(folder).count()
    entry = spark.sql(
        f"SELECT {int(version)}L, '{name}', {stored}L, {_timestamp_literal(created_at)}, CAST(NULL AS STRING)"
    ).toDF(*LOG_COLUMNS)
    others = spark.table(log_table(database)).where(F.col("version_id") != version)

    partition = f"{_check_name(database)}.{_check_name(name)}"
    spark.sql(f"ALTER TABLE {partition} ADD IF NOT EXISTS PARTITION (version_id = {int(version)}) LOCATION {sql_string(folder)}")
    spark.sql(f"ALTER TABLE {partition} PARTITION (version_id = {int(version)}) SET LOCATION {sql_string(folder)}")
    replace_log(spark, database, others.unionByName(entry))


def published(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The logged versions of result ``name``; unlogged partitions are left out."""
    logged = spark.table(log_table(database)).where(F.col("analysis_name") == name).select("version_id")
    return spark.table(f"{_check_name(database)}.{_check_name(name)}").join(logged, "version_id", "left_semi")


def latest_versions(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` log rows with the highest version_id, newest first."""
    return log.orderBy(F.desc("version_id")).limit(n)


# What a semicolon may stand in without ending a statement, and what else the splitter steps over.
_SQL_PART = re.compile(
    r"""
    (?P<comment>--(?:\\\n|[^\r\n])*)
    | (?P<opening>/\*)
    | (?P<end>;)
    | (?P<space>\s+)
    | [rR]'[^']*(?:'|\Z) | [rR]"[^"]*(?:"|\Z)
    | '(?:[^'\\]|\\.)*(?:'|\Z) | "(?:[^"\\]|\\.)*(?:"|\Z) | `[^`]*(?:`|\Z)
    | \w+
    | .
    """,
    re.DOTALL | re.VERBOSE,
)
_COMMENT_EDGE = re.compile(r"/\*|\*/")


def _comment_end(script: str, start: int) -> int:
    """Where the bracketed comment that opens at ``start`` ends, comments inside it included."""
    depth = 0
    for edge in _COMMENT_EDGE.finditer(script, start):
        depth += 1 if edge[0] == "/*" else -1
        if not depth:
            return edge.end()
    return len(script)


def split_statements(script: str) -> list[str]:
    """The statements of a SQL script, each as written, hints and comments within it included.

    Pieces that hold nothing but comments and white space are no statements.
    """
    statements, at, start, end = [], 0, None, 0
    while at < len(script):
        part = _SQL_PART.match(script, at)
        at = _comment_end(script, at) if part.lastgroup == "opening" else part.end()
        if part.lastgroup is None:
            start, end = part.start() if start is None else start, at
        elif part.lastgroup == "end" and start is not None:
            statements.append(script[start:end])
            start = None
    return statements if start is None else [*statements, script[start:end]]


def read_statements(spark: SparkSession, path: str) -> list[str]:
    """The statements of a SQL file on any storage that Spark reads."""
    script = spark.read.text(path, wholetext=True).first()
    return split_statements(script[0] if script else "")


def run_file(spark: SparkSession, path: str) -> DataFrame:
    """Run a SQL file as one batch; see ``run_script``."""
    return run_script(spark, read_statements(spark, path))


def _run_statement(spark: SparkSession, statement: str) -> int | None:
    """Run a statement to its last row; returns the rows of a query, and None for other statements."""
    result = spark.sql(statement)
    if not result.columns:
        return None
    # Names may repeat in a query's result, but not in what is written.
    result = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
    rows = Observation()
    result.observe(rows, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return rows.get.get("rows", 0)


def run_statements(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run statements in order up to the first failure and report on each.

    One row per statement: (statement_no, status, row_count, error), with
    status 'succeeded', 'failed' or 'not_run'. What ran before a failure
    keeps its effect. See ``require_success`` for turning a failure into an error.
    """
    report, failed = [], False
    for number, statement in enumerate(statements, start=1):
        if failed:
            report.append((number, "not_run", None, None))
            continue
        try:
            report.append((number, "succeeded", _run_statement(spark, statement), None))
        except PySparkException as error:
            failed = True
            report.append((number, "failed", None, str(error).split("\n")[0]))
    return spark.createDataFrame(report, "statement_no int, status string, row_count bigint, error string")


def require_success(report: DataFrame) -> None:
    """Raise an error if a statement of ``run_statements`` failed."""
    failure = report.where("status = 'failed'").first()
    if failure:
        raise RuntimeError(f"statement {failure['statement_no']} failed: {failure['error']}")


def run_analysis_file(spark: SparkSession, path: str, database: str) -> DataFrame:
    """Run a SQL file as one batch, then list the ten newest versions in the log of ``database``.

    A missing file or failing statement raises an error, and nothing is
    listed; what ran before keeps its effect. The file may change the current
    database; afterwards it is again what it was.
    """
    current = spark.catalog.currentDatabase()
    try:
        require_success(run_statements(spark, read_statements(spark, path)))
    finally:
        spark.catalog.setCurrentDatabase(current)
    return latest_versions(spark.table(log_table(database)))


def run_script(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run statements in order and sum the batch up in one row.

    The row has status ('success' or 'failed'), the 1-based number of the
    failing statement (null on success), its text, and the error message.
    """
    failure = run_statements(spark, statements).where("status = 'failed'").first()
    outcome = ("success", None, None, None)
    if failure:
        number = failure["statement_no"]
        outcome = ("failed", number, statements[number - 1], failure["error"])
    return spark.createDataFrame(
        [outcome], "status string, failed_statement int, statement string, message string"
    )
