"""Near duplicates by SimHash fingerprints, matched through one-wildcard half fingerprints.

Two 64-bit fingerprints that differ in at most two bits have a half in which
they differ in at most one. Every fingerprint is therefore indexed under each
of its halves with one bit left out: such a pair agrees on the variant without
the differing bit. Equal variants are joined and the full distance is checked,
so no link is missed and none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.flattext import FlatTexts, runs
from blotter.operators.components import connected_components
from blotter.session import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Fingerprints under one variant are compared pairwise up to this number; the
# members of fuller ones are linked through two-wildcard fingerprints instead.
PAIRWISE_LIMIT = 200

# Shingles hashed in one go, which bounds the memory that a very long text takes.
HASHED_AT_ONCE = 1 << 15


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, carried: str = "doc_id") -> DataFrame:
    """SimHash of each text: the ``carried`` column and fingerprint (bigint).

    Words are lower-cased (A to Z); shingles are their runs of
    ``shingle_words`` joined by single spaces, repeats included. A text with
    fewer words has one shingle, and one without words (null, empty or white
    space) the fingerprint zero. Other columns are ignored.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch):
                values = _simhash(FlatTexts(texts, lower=True), shingle_words)
                yield pa.record_batch([part.column(carried), pa.array(values.view(np.int64))], [carried, "fingerprint"])

    kind = docs.schema[carried].dataType.simpleString()
    return docs.select(carried, F.col("text").cast("string").alias("text")).mapInArrow(
        hashed, f"{carried} {kind}, fingerprint bigint"
    )


def _simhash(flat: FlatTexts, shingle_words: int) -> np.ndarray:
    words = np.diff(flat.words)
    counts = np.where(words > 0, np.maximum(1, words - shingle_words + 1), 0)
    # The words again, each followed by one space: a shingle is then one slice.
    lengths = flat.ends - flat.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    joined = np.insert(flat.data[flat.inside], np.cumsum(lengths), ord(" ")).tobytes()

    offsets = np.concatenate([[0], np.cumsum(counts)])
    digest = xxhash.xxh64_intdigest
    totals = np.zeros((len(flat), 64), np.int64)
    for begin in range(0, int(offsets[-1]), HASHED_AT_ONCE):
        shingles = np.arange(begin, min(begin + HASHED_AT_ONCE, int(offsets[-1])))
        text = np.searchsorted(offsets, shingles, "right") - 1
        first = flat.words[text] + shingles - offsets[text]
        last = np.minimum(first + shingle_words, flat.words[text + 1]) - 1
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
            np.uint64,
            len(first),
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, at = np.unique(text, return_index=True)
        totals[texts] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose fingerprints are linked: (doc_id, fingerprint bigint, component_id).

    Fingerprints at most two bits apart are linked, and ``component_id`` is the
    smallest ``doc_id`` that links lead to, the text's own included. Texts
    without words share the fingerprint zero and are linked like any other.
    Every input row gives one row; rows with a null ``doc_id`` are grouped too
    but never name a group, so a group of only such rows has a null id.
    """
    hashed = saved(fingerprints(docs, shingle_words), "fingerprints")
    return hashed.join(_components(hashed, "doc_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(hashed: DataFrame, name: str) -> DataFrame:
    """The smallest ``name`` that links lead to from each distinct fingerprint: (fingerprint, component_id)."""
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min(name).alias("first_id")), "distinct_fingerprints")
    roots = connected_components(links(distinct.select("fingerprint")))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"])
    smallest = named.groupBy("root").agg(F.min("first_id").alias("smallest"))
    linked = named.join(smallest, "root").select("fingerprint", "smallest")
    return distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
    )


def links(distinct: DataFrame, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs at most two bits apart."""
    half = "CASE WHEN slot < 32 THEN 4294967295L ELSE ~4294967295L END"
    variants = (
        distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot"))
        .withColumn("rest", F.expr(f"fingerprint & {half} & ~shiftleft(1L, slot)"))
        .withColumn("crowd", F.count("*").over(Window.partitionBy("slot", "rest")))
    )
    shared = saved(variants.where("crowd > 1"), "shared_variants")
    few = shared.where(F.col("crowd") <= pairwise_limit)
    pairs = (
        few.select("slot", "rest", F.col("fingerprint").alias("a"))
        .join(few.select("slot", "rest", F.col("fingerprint").alias("b")), ["slot", "rest"])
        .where((F.col("a") < F.col("b")) & (_distance(F.col("a"), F.col("b")) <= MAX_DISTANCE))
        .select("a", "b")
    )
    crowded = shared.where(F.col("crowd") > pairwise_limit).select("fingerprint").distinct()
    if crowded.isEmpty():
        return pairs
    return pairs.union(_links_by_two_wildcards(crowded))


def _links_by_two_wildcards(crowded: DataFrame) -> DataFrame:
    """Links between fingerprints that become equal when the same two bits are left out.

    All fingerprints that agree outside two bits are within reach of each
    other, so one link each to the smallest connects them: the links grow
    with the number of fingerprints, not with its square.
    """
    bit = F.explode(F.sequence(F.lit(0), F.lit(63)))
    left_out = F.expr("shiftleft(1L, i) | shiftleft(1L, j)")
    variants = (
        crowded.withColumn("i", bit).withColumn("j", bit).where("i < j")
        .select("fingerprint", left_out.alias("left_out"))
        .withColumn("rest", F.expr("fingerprint & ~left_out"))
    )
    smallest = variants.groupBy("left_out", "rest").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("largest")
    )
    return (
        variants.join(smallest.where("a <> largest"), ["left_out", "rest"])
        .select("a", F.col("fingerprint").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the group of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def distinct_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, columns unchanged: the one with the smallest id.

    Rows without an id come last. Of rows with equal ids, those with different
    texts are different documents, and of equal ones a single row stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.md5("text").alias("content"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "text", key.alias("key"))
    hashed = saved(fingerprints(keyed, carried="key"), "fingerprints")
    firsts = saved(_components(hashed, "key").select(F.col("component_id").alias("key")).distinct(), "first_documents")
    # Equal rows share a key; row_number lets one of them through, mostly before they are sent anywhere.
    again = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
    return (
        keyed.drop("text")
        .join(firsts, "key", "left_semi")
        .withColumn("again", again)
        .where("again = 1")
        .select("doc.*")
    )
