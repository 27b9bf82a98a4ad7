"""Classification of offence names with custom keyword rule sets.

A rule set is rows of (rule_set, tier_rank, label, keyword); one row per set
has a null keyword and gives the default label. Names and keywords compare
lower-cased, keywords as substrings. The lowest tier_rank with a contained
keyword wins.

Rule sets of any size are matched by the same plan. Each keyword is anchored on
its first ``ANCHOR`` characters (or all of them if shorter), each distinct name
is exploded into its substrings of those lengths, and an equi-join on the anchor
finds candidate pairs that a ``contains`` test confirms. The best tier per
distinct name is joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 3


def _rule_rows(rules: DataFrame, rule_set: str) -> DataFrame:
    return rules.where(F.col("rule_set") == F.lit(rule_set)).select(
        "tier_rank", "label", F.lower("keyword").alias("keyword")
    )


def label_names(df: DataFrame, name_col: str, rules: DataFrame, rule_set: str, out_col: str = "label") -> DataFrame:
    """Add ``out_col``: the label of ``rule_set`` for each row's ``name_col``; never null.

    A rule set without a default row raises an error.
    """
    rows = _rule_rows(rules, rule_set)
    if rows.where(F.col("keyword").isNull()).isEmpty():
        raise ValueError(f"rule set {rule_set!r} has no default row (null keyword)")
    return _label_by_join(df, name_col, rows, out_col)


def _label_by_join(df: DataFrame, name_col: str, rows: DataFrame, out_col: str) -> DataFrame:
    keywords = rows.where(F.col("keyword").isNotNull())
    default_label = rows.where(F.col("keyword").isNull()).agg(F.min("label")).scalar()
    tier_labels = keywords.groupBy("tier_rank").agg(F.min("label").alias("_tier_label"))

    names = df.select(F.lower(F.col(name_col)).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    name_len = F.length("_name")

    kw = keywords.select(
        "tier_rank",
        "keyword",
        F.least(F.length("keyword"), F.lit(ANCHOR)).alias("_glen"),
    )
    anchored = kw.where(F.col("_glen") > 0).withColumn("_gram", F.expr("substring(keyword, 1, _glen)"))

    grams = names.where(name_len > 0).select(
        "_name", F.explode(F.sequence(F.lit(1), F.least(name_len, F.lit(ANCHOR)))).alias("_glen")
    ).select(
        "_name",
        "_glen",
        F.explode(F.sequence(F.lit(1), name_len - F.col("_glen") + 1)).alias("_pos"),
    )
    grams = grams.select("_name", "_glen", F.expr("substring(_name, _pos, _glen)").alias("_gram")).distinct()

    matched = (
        grams.join(anchored, ["_glen", "_gram"], "inner")
        .where(F.col("_name").contains(F.col("keyword")))
        .groupBy("_name")
        .agg(F.min("tier_rank").alias("tier_rank"))
    )
    empty_rank = kw.where(F.col("_glen") == 0).agg(F.min("tier_rank")).scalar()
    best = names.join(matched, "_name", "left").withColumn(
        "tier_rank", F.least(F.col("tier_rank"), empty_rank)
    )
    labelled = best.join(tier_labels, "tier_rank", "left").select("_name", "_tier_label")
    joined = df.join(labelled, F.lower(F.col(name_col)) == F.col("_name"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_tier_label"), default_label)).drop("_name", "_tier_label")
