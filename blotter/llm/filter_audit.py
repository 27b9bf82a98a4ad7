"""What each quality filter removes in every order in which the filters could run.

Orders are ranked as in a dictionary, so all orders with the same beginning
form one interval of ranks. Which filters a document fails decides at which
step of which orders it goes. Counts per set of failed filters are therefore
added at the ends of such intervals, and one running sum gives all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common_lines import SPACES
from blotter.session import saved

#: A: few words, B: few different words, C: many capitals, D: markup, E: a copy of another text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Each text's failures of filters A to D: (doc_id, part, digest, failed).

    ``failed`` adds up 1 for A, 2 for B, 4 for C and 8 for D; ``digest`` tells
    texts apart, and ``part`` is the source. Null texts and sources are empty.
    """
    bare = F.btrim("text", F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+", -1))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    tests = (
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike(MARKUP),
    )
    return (
        docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "text")])
        .withColumn("words", words)
        .select("doc_id", "source", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
        .select(
            "doc_id",
            F.col("source").alias("part"),
            F.md5("text").alias("digest"),
            sum((test.cast("int") * (1 << bit) for bit, test in enumerate(tests)), F.lit(0)).alias("failed"),
        )
    )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, and those labelled good and toxic, per part and set of failed filters.

    Of equal texts, the one with the smallest id passes filter E and all others
    fail it, whatever their part; null ids come last, and a row repeated with
    the same id is a copy too. A document is good or toxic if any label with
    its id says so. Columns: part, failed, documents, good, toxic.
    """
    marked = labels.groupBy("doc_id").agg(
        *[F.max((F.col(column) == 1).cast("int")).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    kind = ["part", "failed", "good", "toxic"]
    groups = saved(
        failed_filters(docs)
        .join(marked, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("digest", *kind)
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")),
        "failure_groups",
    )
    first = F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", *kind)).alias("first")
    firsts = groups.groupBy("digest").agg(first).select("first.*")
    # All rows count as copies; then the first of each text moves over to those that are none.
    moved = (
        groups.withColumn("failed", F.col("failed") + COPY)
        .select(*kind, "documents")
        .unionByName(firsts.select(*kind, F.lit(1).alias("documents")))
        .unionByName(firsts.withColumn("failed", F.col("failed") + COPY).select(*kind, F.lit(-1).alias("documents")))
    )
    return (
        moved.groupBy("part", "failed")
        .agg(F.sum("documents").alias("documents"), *[F.sum(F.col(c) * F.col("documents")).alias(c) for c in ("good", "toxic")])
        .where("documents > 0")
    )


@lru_cache(maxsize=4)
def removal_intervals(filters: int) -> np.ndarray:
    """Where documents go: rows (failed set, step, first rank, rank after the last).

    Ranks number the orders of ``filters`` filters as a dictionary would. In
    all orders of an interval, the filter at ``step`` is the first that a
    document with this failed set fails.
    """
    found = []

    def follow(rank: int, step: int, passed: int, left: tuple[int, ...]) -> None:
        width = factorial(len(left) - 1)
        for place, letter in enumerate(left):
            start = rank + place * width
            # Sets that hold this filter and none of those before it.
            found.extend(
                (failed, step, start, start + width)
                for failed in range(1 << filters)
                if failed >> letter & 1 and not failed & passed
            )
            if len(left) > 1:
                follow(start, step + 1, passed | 1 << letter, left[:place] + left[place + 1 :])

    follow(0, 0, 0, tuple(range(filters)))
    return np.array(found)


def removals(counts: np.ndarray, filters: int) -> np.ndarray:
    """What each step of each order removes: [step, rank, measure], from [failed set, measure] counts."""
    failed, step, start, end = removal_intervals(filters).T
    steps = np.zeros((filters, factorial(filters) + 1, counts.shape[1]), np.int64)
    np.add.at(steps, (step, start), counts[failed])
    np.subtract.at(steps, (step, end), counts[failed])
    return np.cumsum(steps, axis=1)[:, :-1]


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order and step, from the counts per part and failed set.

    ``kept`` documents remain after the step and ``removed`` go at it;
    ``redundant`` ones fail its filter but went before, ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are the labelled ones
    among the removed. ``shapley`` is what the filter removes in all orders
    together. A part has at most one count per failed set, however many
    documents it has.
    """
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    names = ["".join(filters[i] for i in order) for order in orders]

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                table = np.zeros((1 << size, 3), np.int64)
                for found in sets:
                    table[found["failed"]] = found["documents"], found["good"], found["toxic"]
                removed = removals(table, size).transpose(1, 0, 2)
                fails = np.array([table[[s for s in range(1 << size) if s >> i & 1], 0].sum() for i in range(size)])
                alone = table[[1 << i for i in range(size)], 0]
                everywhere = np.bincount(orders.ravel(), removed[..., 0].ravel(), size).astype(np.int64)
                columns = {
                    "part": np.full(orders.size, part, object),
                    "filter_order": np.repeat(np.array(names, object), size),
                    "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
                    "kept": table[:, 0].sum() - np.cumsum(removed[..., 0], axis=1),
                    "removed": removed[..., 0],
                    "redundant": fails[orders] - removed[..., 0],
                    "unique_fails": alone[orders],
                    "good_lost": removed[..., 1],
                    "toxic_lost": removed[..., 2],
                    "shapley": everywhere[orders],
                }
                yield pa.record_batch([pa.array(values.ravel()) for values in columns.values()], list(columns))

    sets = F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets")
    measures = "kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley".replace(",", " bigint,")
    return counts.groupBy("part").agg(sets).mapInArrow(audited, f"part string, filter_order string, step int, {measures} bigint")


def filter_interactions(spark, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, per source."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(failure_counts(docs, labels))
