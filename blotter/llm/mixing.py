"""Mix sources by temperature: flatten their token shares until a target is met.

A source with share p of all tokens gets a weight in proportion to p^x. An
exponent of 1 keeps the natural shares, 0 makes all sources equal. The
exponent is the largest whose weights are as even as asked, unless small
sources would then be repeated more often than allowed.

Weights are realised in blocks: the documents of a source are dealt into
blocks by a hash of their id. Each pass over a source takes its blocks in a
new order, and the last pass stops where the source's token budget is spent.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import saved

# Entropy of the weights, as a part of that of equal weights.
TARGET_EVENNESS = 0.95
MAX_REPEATS = 4.0
BLOCKS = 256
SEED = 17


def with_mix_keys(docs: DataFrame) -> DataFrame:
    """Rows packed as ``doc``, with what mixing decides by: _source, _block, _order and _tokens (words).

    A null source counts as the empty one, a null text has no tokens. Rows are
    spread by id and text, so null or repeated ids don't keep texts together;
    only rows equal in both are always taken equally often.
    """
    return docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(BLOCKS)).cast("int").alias("_block"),
        F.xxhash64("doc_id", "text", F.lit(SEED + 1)).alias("_order"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("_tokens"),
    )


def find_exponent(sources: DataFrame, scale: float, evenness: float, max_repeats: float) -> float:
    """The exponent for ``sources`` (_source, share), when ``scale`` times their tokens are wanted.

    Both conditions change in one direction with the exponent, so it is
    bisected; one pass over the sources tests 15 exponents, four halvings.
    """
    known = sources.agg(F.count("*"), F.min("share")).first()
    if known[0] < 2:
        return 1.0

    def search(holds) -> float:
        """The smallest exponent from which on ``holds`` is false, within 0 to 1."""
        low, high = 0.0, 1.0
        for _ in range(5):
            points = [low + (high - low) * i / 16 for i in range(1, 16)]
            power = [F.pow("share", F.lit(x)) for x in points]
            sums = sources.agg(*[F.sum(p) for p in power], *[F.sum(p * F.ln("share")) for p in power]).first()
            true = sum(holds(x, sums[i], sums[i + 15]) for i, x in enumerate(points))
            low, high = low + (high - low) * true / 16, low + (high - low) * (true + 1) / 16
        return high

    def even(x: float, total: float, logs: float) -> bool:
        return log(total) - x * logs / total >= evenness * log(known[0])

    def repeated(x: float, total: float, logs: float) -> bool:
        return scale * exp((x - 1) * log(known[1])) / total > max_repeats

    return max(search(even), search(repeated))


def plan_mix(
    docs: DataFrame,
    budget: int | None = None,
    evenness: float = TARGET_EVENNESS,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """How often each block is taken: (_source, _block, weight, copies, extra_below).

    Documents of a block are taken ``copies`` times, and once more if their
    _order is below ``extra_below``. ``budget`` is in tokens and defaults to
    the tokens there are. Sources without tokens are taken once.
    """
    keys = saved(with_mix_keys(docs).select("_source", "_block", "_order", "_tokens"), "mix_keys")
    blocks = saved(keys.groupBy("_source", "_block").agg(F.sum("_tokens").alias("tokens")), "mix_blocks")
    sources = saved(blocks.groupBy("_source").agg(F.sum("tokens").alias("source_tokens")), "mix_sources")
    total = sources.agg(F.sum("source_tokens")).first()[0] or 1
    shares = sources.where("source_tokens > 0").withColumn("share", F.col("source_tokens") / total)
    wanted = total if budget is None else budget
    exponent = find_exponent(shares, wanted / total, evenness, max_repeats)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0

    passes = F.col("weight") * wanted / F.col("source_tokens")
    quotas = (
        shares.withColumn("weight", F.pow("share", F.lit(exponent)) / norm)
        .withColumn("copies", F.floor(passes).cast("int"))
        .withColumn("rest", (passes - F.col("copies")) * F.col("source_tokens"))
        .select("_source", "weight", "copies", "rest")
    )
    in_order = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", "copies"), "_block")
    ordered = saved(
        blocks.join(quotas, "_source", "left").withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens")),
        "mix_order",
    )
    # The block in which a source's budget runs out is cut at a document.
    last = ordered.where("before < rest AND before + tokens > rest").select("_source", "_block", (F.col("rest") - F.col("before")).alias("left"))
    so_far = F.sum("_tokens").over(Window.partitionBy("_source", "_block").orderBy("_order")) - F.col("_tokens")
    cuts = (
        keys.join(last, ["_source", "_block"])
        .withColumn("so_far", so_far)
        .where("so_far >= left")
        .groupBy("_source", "_block")
        .agg(F.min("_order").alias("cut"))
    )
    top = F.lit(2**63 - 1)
    extra = F.when(F.col("before") < F.col("rest"), F.coalesce("cut", top)).otherwise(F.lit(-(2**63)))
    return saved(
        ordered.join(cuts, ["_source", "_block"], "left").select(
            "_source", "_block", "weight",
            F.coalesce("copies", F.lit(1)).alias("copies"),
            F.coalesce(extra, F.lit(-(2**63))).alias("extra_below"),
        ),
        "mix_plan",
    )


def _taken(docs: DataFrame, **targets: float) -> DataFrame:
    """The packed documents, one row per copy, with the columns that mixing adds."""
    plan = plan_mix(docs, **targets)
    times = F.col("copies") + F.when(F.col("_order") < F.col("extra_below"), 1).otherwise(0)
    return (
        with_mix_keys(docs)
        .join(plan, ["_source", "_block"])
        .where(times > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
        .select("doc", "_tokens", "weight", "epoch", F.xxhash64("_source", "_block", "epoch").alias("place"))
    )


def mix_documents(docs: DataFrame, **targets: float) -> DataFrame:
    """The mixed documents with their columns, one row per copy, and ``_tokens``, ``weight``, ``epoch`` and ``place``.

    ``epoch`` counts a document's copies from 0; sorted by epoch and ``place``,
    the blocks of all sources are interleaved at random. Input columns named
    like the added ones are replaced. See ``plan_mix`` for the targets. Texts
    are not shuffled: the plan has one row per block.
    """
    added = ["_tokens", "weight", "epoch", "place"]
    return _taken(docs, **targets).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], *added)


def mixture(spark, data_dir: str) -> DataFrame:
    """Every document taken into the mix, once per copy, with its source's weight."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_documents(docs).select(
        "doc_id", "source", F.col("_tokens").alias("n_tokens"), "weight", "epoch", "place"
    )


def mixed_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents with their columns unchanged, one row per copy."""
    return _taken(docs).select("doc.*")
