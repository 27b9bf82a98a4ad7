"""Text quality by supervised subword embeddings.

Each text is the average of learned vectors of its features: words, pairs of
neighbouring words, and character n-grams within words, hashed into buckets.
A softmax layer on the average gives the probability of good quality. Vectors
and layer are trained together by stochastic gradient descent.

The layer is linear, so a text's logit is the average of one number per
bucket (its vector times the layer). Scoring looks up that number only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.flattext import FlatTexts, mix, runs

BUCKETS = 1 << 16
DIMENSIONS = 16
CHARACTER_GRAMS = (3, 4)

# Labelled texts used for training, at most; which ones is decided by a hash of their id.
TRAINING_TEXTS = 2000
# One text a step; a smaller sample is passed over more often.
STEPS = 10_000
LEARNING_RATE = 0.5

# A text is good when its score reaches this.
GOOD_SCORE = 0.3


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that training must not see."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def features(flat: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of a run of texts, and the text it belongs to.

    A pair of words is hashed by the difference of the words' hashes, so a
    word that follows itself gives the same feature whatever the word is.
    """
    owner = flat.owner()
    words = flat.hashes(flat.starts, flat.ends)
    neighbours = owner[1:] == owner[:-1]
    hashes = [words, mix((words[1:] - words[:-1])[neighbours] + np.uint64(1))]
    owners = [owner, owner[1:][neighbours]]
    word_of = np.repeat(np.arange(len(words)), flat.ends - flat.starts)
    places = np.flatnonzero(flat.inside)
    for size in CHARACTER_GRAMS:
        fits = places + size <= flat.ends[word_of]
        starts = places[fits]
        hashes.append(flat.hashes(starts, starts + size))
        owners.append(owner[word_of[fits]])
    return (np.concatenate(hashes) >> np.uint64(48)).astype(np.int64) % BUCKETS, np.concatenate(owners)


@dataclass
class SubwordClassifier:
    """Trained weights, folded into one number per bucket."""

    bucket_logits: np.ndarray
    intercept: float

    def scores(self, flat: FlatTexts) -> np.ndarray:
        """Probability of label 1 for each text; a text without words has only the intercept."""
        buckets, owners = features(flat)
        total = np.bincount(owners, self.bucket_logits[buckets], len(flat))
        count = np.bincount(owners, minlength=len(flat))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.intercept)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS) -> SubwordClassifier:
    """Fit vectors and softmax layer; each row holds its buckets and their shares of the text."""
    random = np.random.default_rng(7)
    vectors = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer = np.zeros((DIMENSIONS, 2))
    bias = np.zeros(2)
    order = np.concatenate([random.permutation(len(rows)) for _ in range(-(-steps // len(rows)))]) if rows else []
    for step, i in enumerate(order[:steps]):
        rate = LEARNING_RATE * (1 - step / steps)
        buckets, shares = rows[i]
        mean = shares @ vectors[buckets]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= rate * error
        # Shares are tiny for long texts; scaling by their norm gives each text the same say.
        vectors[buckets] -= rate * np.outer(shares / np.sqrt(shares @ shares), back)
    return SubwordClassifier(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int = TRAINING_TEXTS) -> SubwordClassifier:
    """Train on at most ``limit`` labelled texts for which ``allowed`` holds; a repeated id counts once.

    ``labels`` has doc_id and label (0 or 1); rows with a null label are
    ignored. With no usable label every score is one half. Only bucket shares
    of the sampled texts reach the driver, at most one per bucket and text.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1) & allowed)
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch):
                buckets, owners = features(FlatTexts(texts))
                keys, counts = np.unique(owners * BUCKETS + buckets, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS).astype(np.int32)
                columns = [
                    part.column("doc_id"),
                    part.column("label"),
                    pa.ListArray.from_arrays(cuts, pa.array((keys % BUCKETS).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                ]
                yield pa.record_batch(columns, ["doc_id", "label", "buckets", "counts"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    sample = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(chosen, "doc_id")
        .select("doc_id", "label", "text")
        .dropDuplicates(["doc_id"])
        .mapInArrow(counted, f"doc_id {ids}, label int, buckets array<int>, counts array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    rows, wanted = [], []
    for buckets, counts, label in zip(sample["buckets"], sample["counts"], sample["label"].to_pylist()):
        if len(buckets):
            counts = counts.values.to_numpy()
            rows.append((buckets.values.to_numpy(), counts / counts.sum()))
            wanted.append(label)
    return train(rows, np.array(wanted, np.int64))


def score_texts(docs: DataFrame, model: SubwordClassifier, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the probability that the text is good. Null texts count as empty.

    The column may have another name; an input column of that name is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.scores(FlatTexts(texts)))], [*part.schema.names, score]
                )

    kept = docs.drop(score)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scored, f"{fields}, `{score}` double")


def _fitted(spark, docs: DataFrame, data_dir: str) -> SubwordClassifier:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return fit_on_labels(docs, labels, ~is_held_out(F.col("doc_id"), 5, 0))


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, _fitted(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def good_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, with their columns unchanged."""
    model = _fitted(spark, docs, data_dir)
    score = max(docs.columns, key=len) + "_score"  # longer than any name there is
    return score_texts(docs, model, score).where(F.col(f"`{score}`") >= GOOD_SCORE).select(*docs.columns)
