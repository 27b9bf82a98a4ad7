"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is cut into bands of about equal counts. The bands are the
coordinates of a cell, and a Hilbert curve visits all cells so that
neighbours on the curve are neighbours in every dimension. Runs of the curve
make shards that each cover a narrow range of every dimension at once, so a
filter on any of them skips most files by their minimum and maximum.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import run_dir, saved

SHARDS = 16
BITS = 4

# Cells are numbered in parts of about this fraction of all rows, so a cell that
# holds a third of them isn't sorted by one task.
CELL_PARTS = 256


def category_bands(names: DataFrame, bits: int = BITS) -> DataFrame:
    """A band for each of the ``names`` (name): names in order, cut where their rows reach an equal share.

    Whole names are compared, so those with a common beginning are told apart.
    One task orders the distinct names.
    """
    counts = names.groupBy("name").agg(F.count("*").alias("rows"))
    middle = F.sum("rows").over(Window.orderBy("name")) - F.col("rows") / 2
    total = F.sum("rows").over(Window.partitionBy())
    return saved(counts.select("name", F.floor(middle * 2**bits / total).cast("int").alias("band")), "category_bands")


def with_curve_index(docs: DataFrame, categories: list[str], numbers: list[str], bits: int = BITS) -> DataFrame:
    """Rows packed as ``doc``, with ``curve_index``: the place on the curve of the cell that a row lies in.

    Columns of text are cut into 2^bits bands by their names, and numbers at
    their approximate quantiles. Nulls are in the lowest band. ``spread`` is a
    hash that only equal ids with equal texts share.
    """
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    edges = docs.select(*[F.percentile_approx(F.col(n).cast("bigint"), cuts, 10000).alias(n) for n in numbers]).first()
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("spread"))
    cell = F.lit(0)
    for name in categories:
        bands = category_bands(docs.select(F.col(name).cast("string").alias("name"))).select("name", F.col("band").alias(f"{name}_band"))
        packed = packed.join(bands, F.col("doc")[name].cast("string") == F.col("name"), "left").drop("name")
        cell = cell * 2**bits + F.coalesce(f"{name}_band", F.lit(0))
    for name in numbers:
        cell = cell * 2**bits + _band(F.col("doc")[name].cast("bigint"), edges[name])
    places = [str(curve_place(at, bits)) for at in product(range(2**bits), repeat=len(categories) + len(numbers))]
    table = F.split(F.lit(",".join(places)), ",")
    return packed.select("doc", "spread", F.get(table, cell).cast("bigint").alias("curve_index"))


def _band(value: Column, edges: list | None) -> Column:
    above = [F.when(value > edge, 1).otherwise(0) for edge in sorted(set(edges or []))]
    return sum(above, F.lit(0))


def curve_place(coordinates: tuple[int, ...], bits: int) -> int:
    """The place on the Hilbert curve of a cell with ``bits`` bits in each coordinate.

    From the largest sub-cubes to the smallest, the lower bits are mirrored
    or swapped between axes so that the curve enters each sub-cube beside
    where it left the one before. The Gray code of the remaining bits,
    taken level by level, is the place.
    """
    at = list(coordinates)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(len(at)):
            if at[axis] >> level & 1:
                at[0] ^= lower
            else:
                swapped = (at[0] ^ at[axis]) & lower
                at[0] ^= swapped
                at[axis] ^= swapped
    gray = 0
    for level in range(bits - 1, -1, -1):
        for value in at:
            gray = gray << 1 | value >> level & 1
    # Decoding the Gray code: each bit is the parity of the bits above it.
    place = 0
    while gray:
        place ^= gray
        gray >>= 1
    return place


def assign_shards(docs: DataFrame, categories: list[str], numbers: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, cutting the curve into runs whose row counts differ by one at most.

    ``slot`` numbers a shard's rows from 0 in curve order. All rows are placed; nulls, repeated ids and empty texts are
    rows like any other. Columns named like the new ones are replaced.
    """
    indexed = with_curve_index(docs, categories, numbers)
    cells = saved(indexed.groupBy("curve_index").agg(F.count("*").alias("rows")), "cell_counts")
    total = cells.agg(F.sum("rows")).first()[0] or 1
    # The number of cells is fixed, and that of parts at most CELL_PARTS higher: both tables stay small.
    parts = cells.select("curve_index", F.expr(f"(rows * {CELL_PARTS} + {total - 1}L) div {total}L").alias("parts"))
    placed = indexed.join(F.broadcast(parts), "curve_index").withColumn("part", F.pmod("spread", "parts")).drop("parts")
    counts = saved(placed.groupBy("curve_index", "part").agg(F.count("*").alias("rows")), "part_counts")
    before = F.sum("rows").over(Window.orderBy("curve_index", "part")) - F.col("rows")
    starts = counts.select("curve_index", "part", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("curve_index", "part").orderBy("spread")) - 1
    shard = F.expr(f"(place * {shards}) div {total}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    # Dealt by ranges of the curve, rows are numbered and written where they then lie: texts move once.
    return (
        placed.repartitionByRange("curve_index", "part")
        .withColumn("within", within)
        .join(F.broadcast(starts), ["curve_index", "part"])
        .withColumn("place", F.col("start") + F.col("within"))
        .withColumn("shard", shard.cast("int"))
        .select(*kept, "shard", (F.col("place") - first).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write documents as one folder per shard under ``path``, each in curve order, and return them as stored.

    The curve runs through what documents are commonly filtered by: language, source and length.
    """
    placed = assign_shards(docs, ["lang", "source"], ["n_chars"], shards)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Write the shards and list what they hold: each document's size, checksum, shard and slot."""
    stored = write_shards(docs, run_dir(docs.sparkSession, "shards"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark, data_dir: str) -> DataFrame:
    """Shard all documents: the shard and slot of each."""
    return shard_manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))


def sharded_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard the given documents: the shard and slot of each."""
    return shard_manifest(docs)
