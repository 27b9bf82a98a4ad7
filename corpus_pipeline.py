"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents for the
next one; the last returns where each document is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.classifier import good_documents
from blotter.llm.decontaminate import clean_documents
from blotter.llm.hilbert import sharded_documents
from blotter.llm.mixing import mixed_documents
from blotter.llm.simhash_dedup import distinct_documents
from blotter.session import saved

STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, keeping each stage's result as Parquet."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
