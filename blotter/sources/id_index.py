"""An index of stored ids, so that a delivery reads only the parts in which its ids may lie.

Ids are hashed into buckets of about IDS_PER_BUCKET, one row each, and buckets
into parts, one folder each. Beside its ids a bucket has a Bloom filter of
four bitmaps. Ids of a delivery are first held against the filters, a fifth of
the size of the ids; only parts with a possible match are then read in full.

Packed in files, ids and bitmaps look far smaller than they are in memory. Joins
with them are therefore sort-merge joins by hint, as Spark might otherwise
broadcast the whole index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "incident_id"
IDS_PER_BUCKET = 10_000
BUCKETS_PER_PART = 100
MAX_PARTS = 10_000
#: What Spark's bitmap functions hold.
BITS = 32_768
FILTERS = 4
SCHEMA = (
    f"bucket BIGINT, ids ARRAY<STRUCT<{ID}: BIGINT>>, "
    + "".join(f"filter{i} BINARY, " for i in range(FILTERS))
    + "buckets BIGINT, batch BIGINT, part INT"
)
#: The batch of ids that were stored before any delivery.
FIRST_BATCH = -1


def _bit(number: int) -> Column:
    """The position of an id in its bucket's bitmap ``number``."""
    return F.pmod(F.hash(ID, F.lit(number)), F.lit(BITS))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit % 8) == 1


@dataclass(frozen=True)
class IdIndex:
    """The index at ``path``; null is an id like any other."""

    path: str
    buckets: int

    @classmethod
    def create(cls, ids: DataFrame, path: str, expected: int = 0) -> IdIndex:
        """Index the stored ids in a new folder, with room for ``expected`` ids if they will be more."""
        index = cls(path, max(ids.count(), expected) // IDS_PER_BUCKET + 1)
        index.add(ids, FIRST_BATCH)
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> IdIndex:
        """An index made earlier."""
        row = spark.read.schema(SCHEMA).parquet(path).select("buckets").first()
        return cls(path, row[0] if row else 1)

    def _placed(self, ids: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(ID), F.lit(self.buckets))
        parts = min(self.buckets // BUCKETS_PER_PART + 1, MAX_PARTS)
        return ids.select(ID, bucket.alias("bucket")).withColumn("part", (F.col("bucket") % parts).cast("int"))

    def add(self, ids: DataFrame, batch: int) -> None:
        """Add the ids of a batch; adding a batch again replaces what it added before.

        The index keeps the number of buckets it was created with. Once it has
        grown many times over, a new one has more and smaller parts again.
        """
        self._write(self._placed(ids).withColumn("stays", F.lit(True)), batch)

    def remove(self, ids: DataFrame, batch: int) -> None:
        """Take ``ids`` out of a batch; only the parts that they fall in are written again."""
        gone = self._placed(ids).select(F.col("part").alias("_part"), F.col(ID).alias("_gone"), F.lit(False).alias("stays"))
        parts = [row[0] for row in gone.select("_part").distinct().collect()]
        stored = self._rows(ids.sparkSession).where((F.col("batch") == batch) & F.col("part").isin(parts))
        stored = stored.select("part", "bucket", F.inline_outer("ids"))
        same = (F.col("part") == F.col("_part")) & F.col(ID).eqNullSafe(F.col("_gone"))
        left = stored.join(gone.hint("merge"), same, "left").select("part", "bucket", ID, F.coalesce("stays", F.lit(True)).alias("stays"))
        # The files read are replaced, so the rows are set down first.
        self._write(left.checkpoint(eager=True), batch)

    def _write(self, placed: DataFrame, batch: int) -> None:
        """Replace the parts of a batch that ``placed`` has rows for. A bucket none of whose ids stay is kept, empty."""
        bitmaps = [F.bitmap_construct_agg(F.when(F.col("stays"), _bit(i))).alias(f"filter{i}") for i in range(FILTERS)]
        (
            placed.groupBy("part", "bucket")
            .agg(F.collect_list(F.when(F.col("stays"), F.struct(ID))).alias("ids"), *bitmaps)
            .withColumns({"buckets": F.lit(self.buckets).cast("bigint"), "batch": F.lit(batch).cast("bigint")})
            .repartition("part")
            .sortWithinPartitions("part", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "part")
            .parquet(self.path)
        )

    def _rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        rows = spark.read.schema(SCHEMA).parquet(self.path)
        return rows if before is None else rows.where(F.col("batch") < before)

    def parts_with(self, wanted: DataFrame, before: int | None = None) -> dict[int, list[int]]:
        """The parts of each batch that may hold ids of ``wanted``; only filters are read."""
        asked = self._placed(wanted).select("part", "bucket", *[_bit(i).alias(f"bit{i}") for i in range(FILTERS)])
        may_hold = F.lit(True)
        for i in range(FILTERS):
            may_hold &= _is_set(F.col(f"filter{i}"), F.col(f"bit{i}"))
        filters = self._rows(wanted.sparkSession, before).drop("ids").hint("merge")
        found = filters.join(asked, ["part", "bucket"]).where(may_hold)
        return dict(found.groupBy("batch").agg(F.collect_set("part")).collect())

    def held(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """The distinct ids of ``wanted`` that are stored, in batches before ``before`` if given."""
        folder = F.lit(False)
        for batch, parts in self.parts_with(wanted, before).items():
            folder |= (F.col("batch") == batch) & F.col("part").isin(parts)
        stored = self._rows(wanted.sparkSession).where(folder).select(F.inline("ids").alias("_stored")).hint("merge")
        return wanted.select(ID).distinct().join(stored, F.col(ID).eqNullSafe(F.col("_stored")), "left_semi")
