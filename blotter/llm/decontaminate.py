"""Find documents that contain items of a benchmark.

Each item is compared with windows of its own size. A window can only be
similar if it shares most of the item's five-word shingles, in whatever order,
so windows are cut where enough shared ones lie close together. Windows and
items get SimHash fingerprints, which are cut into eight blocks. Items are
indexed under every block with up to two bits changed, so that all pairs
within 23 bits meet; their exact similarity over weighted shingles decides.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

BLOCK_BITS = 8
# Each of the eight blocks would need three differing bits to hide a pair from the index.
MAX_DISTANCE = 3 * (64 // BLOCK_BITS) - 1


def with_shingles(texts: DataFrame, *ids: str) -> DataFrame:
    """The ids and the hashes of all five-word shingles of each text, in order.

    Words are runs of letters and digits in lower case, so punctuation and
    line breaks don't matter. Null texts and texts of fewer than five words
    have null shingles.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) >= SHINGLE_WORDS, each)

    return texts.select(*ids, _once(F.split(plain, " "), hashed).alias("shingles"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(shingles: Column) -> Column:
    """SimHash: a bit is set if it is set in over half of the shingles, repeats counted."""
    none = F.lit(0).cast("bigint")

    def bits(hashes: Column) -> Column:
        def add(so_far: Column, place: Column) -> Column:
            having = F.filter(hashes, lambda h: F.getbit(h, place) == 1)
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
            return so_far.bitwiseOR(F.when(2 * F.size(having) > F.size(hashes), bit).otherwise(none))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, add)

    return _once(shingles, bits)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items inside documents: (doc_id, item_id, similarity, first_word).

    One row per document and item whose most similar window reaches
    MIN_SIMILARITY; ``first_word`` is where that window starts. Items with the
    same words are one item, named by their smallest id. Items and documents
    of fewer than five words, null texts and rows without an id never match.
    """
    items = saved(
        with_shingles(benchmark.where("item_id IS NOT NULL"), "item_id")
        .where("shingles IS NOT NULL")
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "shingles", F.size("shingles").alias("length"), fingerprint(F.col("shingles")).alias("item_print")),
        "benchmark_items",
    )
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    windows = saved(_windows(known, saved(_starts(known, items), "window_starts")), "benchmark_windows")
    return (
        _exact_similarity(_within_distance(windows, items), windows, items)
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"))
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Shingles of each text; texts with the same doc_id are told apart by a hash of them."""
    return with_shingles(docs, "doc_id").withColumn("text_hash", F.xxhash64("shingles"))


def _starts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where windows start that may reach MIN_SIMILARITY to an item of their length.

    A window that starts before a shared shingle gains nothing over one that
    starts at it, so only windows that start at one are taken, if enough
    others follow within the item's length.
    """
    in_items = saved(items.select("item_id", "length", F.explode("shingles").alias("shingle")).distinct(), "item_shingles")
    # The outer form: for the other, Spark adds a filter that computes all shingles again.
    places = F.posexplode_outer("shingles").alias("place", "shingle")
    hits = (
        _with_text_hash(docs)
        .select("doc_id", "text_hash", F.size("shingles").alias("text_length"), places)
        .join(in_items, "shingle")
        .groupBy("doc_id", "text_hash", "text_length", "item_id", "length")
        .agg(F.sort_array(F.collect_list("place")).alias("hits"))
    )
    # similarity = hits / (size + length - hits), solved for hits; rounding must not raise the number.
    size = "least(length, text_length - hits[i])"
    least_hits = f"int(ceil({MIN_SIMILARITY / (1 + MIN_SIMILARITY)} * (length + {size}) - 1e-6))"
    starts = F.expr(f"filter(hits, (place, i) -> get(hits, i + {least_hits} - 1) < place + length)")
    return hits.select("doc_id", "text_hash", "length", F.explode(starts).alias("start")).distinct()


def _windows(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """The windows with their shingles and fingerprints; only documents that have one are cut again."""
    found = saved(starts.select("doc_id").distinct(), "window_documents")
    return (
        _with_text_hash(docs.join(found, "doc_id", "left_semi"))
        .join(starts, ["doc_id", "text_hash"])
        .select("doc_id", "text_hash", "length", "start", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("window"))
        .distinct()
        .withColumn("window_print", fingerprint(F.col("window")))
    )


def _blocks(value: Column) -> Column:
    return F.array(*[F.shiftrightunsigned(value, BLOCK_BITS * k).bitwiseAND(2**BLOCK_BITS - 1) for k in range(64 // BLOCK_BITS)])


def _within_distance(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a window and an item of its length whose fingerprints differ in at most MAX_DISTANCE bits."""
    bits = [0, *(1 << bit for bit in range(BLOCK_BITS))]
    changes = F.array(*[F.lit(change) for change in sorted({a | b for a in bits for b in bits})])
    index = items.select("item_id", "length", "item_print", F.posexplode(_blocks(F.col("item_print"))).alias("block", "value"))
    index = index.withColumn("value", F.explode(F.transform(changes, lambda change: F.col("value").bitwiseXOR(change))))
    window = ["doc_id", "text_hash", "length", "start"]
    probes = windows.select(*window, "window_print", F.posexplode(_blocks(F.col("window_print"))).alias("block", "value"))
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= MAX_DISTANCE
    return probes.join(index, ["length", "block", "value"]).where(near).select(*window, "item_id").distinct()


def _exact_similarity(candidates: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """Weighted Jaccard similarity, a shingle's weight being how often it occurs."""
    window = ["doc_id", "text_hash", "length", "start"]
    in_window = (
        windows.select(*window, F.size("window").alias("size"), F.explode("window").alias("shingle"))
        .groupBy(*window, "size", "shingle")
        .agg(F.count("*").alias("in_window"))
    )
    in_item = items.select("item_id", F.explode("shingles").alias("shingle")).groupBy("item_id", "shingle").agg(F.count("*").alias("in_item"))
    return (
        candidates.join(in_window, window)
        .join(in_item, ["item_id", "shingle"])
        .groupBy(*window, "item_id", "size")
        .agg(F.sum(F.least("in_window", "in_item")).alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("size") + F.col("length") - F.col("shared")))
    )


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def clean_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without benchmark items, with their columns unchanged."""
    found = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(saved(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
