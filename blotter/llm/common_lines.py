"""Lines that many documents share, such as licences and menus, removed from all of them.

Only hashes of lines travel: first to count the documents that hold each
line, then to find where the frequent ones stand. Each document is put
together again from the positions that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import saved

MIN_DOCUMENTS = 10
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes lines equal: without white space at both ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # ``lower`` is much faster, but changes letters beyond A to Z too.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hashes(key: Column) -> list[Column]:
    """96 bits, so that no two of even a trillion lines are likely to be taken for one."""
    return [F.xxhash64(key).alias("line"), F.hash(key).alias("check")]


def frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes (line, check) of the line keys that at least ``min_documents`` rows of ``docs`` hold.

    A row that holds a line several times counts once. Keys without a
    character are never frequent.
    """
    keys = F.array_distinct(F.transform(_lines(F.col("text")), line_key))
    return (
        docs.select(F.explode(keys).alias("key"))
        .where("key <> ''")
        .groupBy(*_hashes(F.col("key")))
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("line", "check")
    )


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` of its rows hold.

    Every row stays, with its other columns. ``text`` holds the lines that are
    left, joined by line feeds; ``n_lines`` and ``n_dropped`` count the lines
    before and those removed, and replace input columns of these names. A null
    text is an empty one, which has one empty line. Each row is a document of
    its own, whether or not its id is null or repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows with equal ids are told apart by their texts; if those are equal too, so are their lines.
    row = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("content")]
    texts = docs.select("doc_id", text.alias("text"))
    frequent = saved(frequent_lines(texts, min_documents), "frequent_lines")
    dropped = (
        texts.select(*row, F.posexplode(_lines(F.col("text"))).alias("position", "text"))
        .select("id", "content", "position", *_hashes(line_key(F.col("text"))))
        .join(frequent, ["line", "check"], "left_semi")
        .groupBy("id", "content")
        .agg(F.collect_list("position").alias("dropped"))
    )

    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"), text.alias("whole"))
    found = whole.join(dropped, F.col("own_id").eqNullSafe(F.col("id")) & (F.xxhash64("whole") == F.col("content")), "left")
    lines = found.select("doc", "whole", "dropped", _lines(F.col("whole")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = lines.select("doc", "whole", "lines", F.when(F.col("dropped").isNotNull(), left).alias("left"))
    joined = F.array_join(F.transform("left", lambda position: F.get("lines", position)), "\n")
    counts = {
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("bigint"),
    }
    columns = [
        F.coalesce(joined, "whole").alias(name) if name == "text" else F.col("doc")[name].alias(name)
        for name in docs.columns
        if name not in counts
    ]
    return kept.select(*columns, *[count.alias(name) for name, count in counts.items()])


def line_report(spark, data_dir: str) -> DataFrame:
    """How many lines each document had and lost, with a digest of what is left."""
    cleaned = without_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
