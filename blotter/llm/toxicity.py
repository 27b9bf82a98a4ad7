"""Toxicity by gradient-boosted trees over dense features, with calibrated scores.

The features are rates per word: lexicon words, lexicon words near a
second-person word, capitals, exclamation and question marks, and words
disguised with digits or symbols. The lexicon is learned from labelled texts
as words and word beginnings that occur in toxic texts nearly alone, so it
covers every language that the labels cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.classifier import is_held_out
from blotter.llm.flattext import LOWER, FlatTexts, runs
from blotter.session import saved

# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "ti", "tus", "usted", "ustedes",
)
NEAR_WORDS = 5

# Labelled texts used for training, at most; which ones is decided by a hash of their id.
TRAINING_TEXTS = 6000
# A lexicon entry occurs in at least this many toxic texts, and at least this share of its texts is toxic.
ENTRY_TEXTS = 4
ENTRY_SHARE = 0.75
LEXICON_ENTRIES = 5000
# Besides whole words, their first so many bytes are entries.
BEGINNINGS = (5, 6, 7, 8)

TREES = 20
TREE_DEPTH = 3
TOXIC_SCORE = 0.7

FEATURES = ["lexicon", "lexicon_near_you", "capitals", "marks", "disguised", "lexicon_any"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[[ord("!"), ord("?")]] = True


def _entries(flat: FlatTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Possible lexicon entries of the words: (word numbers, hashes), whole words first.

    Words are compared without the marks that follow their last letter.
    """
    last = np.maximum.accumulate(np.where(_LETTER[flat.data], np.arange(len(flat.data)), -1))
    ends = last[flat.ends - 1] + 1
    words = np.flatnonzero(ends > flat.starts)
    starts, ends = flat.starts[words], ends[words]
    found = [(words, flat.hashes(starts, ends))]
    for size in BEGINNINGS:
        long = ends - starts > size
        # Shifted by the size, a beginning differs from the same bytes as a whole word.
        found.append((words[long], flat.hashes(starts[long], starts[long] + size) + np.uint64(size)))
    return found


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the entries that mark toxic texts; ``labelled`` has text and label."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch):
                flat = FlatTexts(texts, lower=True)
                owner = flat.owner()
                label = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                for words, hashes in _entries(flat):
                    # One count per text: the first of equal (text, entry) pairs.
                    order = np.lexsort((hashes, owner[words]))
                    texts_of, sorted_hashes = owner[words][order], hashes[order]
                    new = np.ones(len(order), bool)
                    new[1:] = (texts_of[1:] != texts_of[:-1]) | (sorted_hashes[1:] != sorted_hashes[:-1])
                    keys, inverse = np.unique(sorted_hashes[new], return_inverse=True)
                    toxic = np.bincount(inverse, label[texts_of[new]], len(keys)).astype(np.int64)
                    yield pa.record_batch(
                        [pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(np.bincount(inverse, minlength=len(keys)))],
                        ["entry", "toxic", "texts"],
                    )

    counts = labelled.select("text", "label").mapInArrow(counted, "entry bigint, toxic bigint, texts bigint")
    chosen = (
        counts.groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where((F.col("toxic") >= ENTRY_TEXTS) & (F.col("toxic") >= ENTRY_SHARE * F.col("texts")))
        .orderBy(F.desc("toxic"), "entry")
        .limit(LEXICON_ENTRIES)
        .select("entry")
        .toArrow()
    )
    return np.sort(chosen["entry"].to_numpy().view(np.uint64))


def toxicity_features(docs: DataFrame, lexicon: np.ndarray, carried: str = "doc_id") -> DataFrame:
    """Dense features of each whole text: the ``carried`` column and FEATURES. A text without words has zeros."""
    you = FlatTexts(pa.array(list(SECOND_PERSON)))
    second_person = np.sort(you.hashes(you.starts, you.ends))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in runs(batch):
                values = _rates(FlatTexts(texts), lexicon, second_person)
                yield pa.RecordBatch.from_pydict({carried: part.column(carried)} | values)

    kind = docs.schema[carried].dataType.simpleString()
    return docs.select(carried, F.col("text").cast("string").alias("text")).mapInArrow(
        measured, f"{carried} {kind}, " + ", ".join(f"{name} double" for name in FEATURES)
    )


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _rates(flat: FlatTexts, lexicon: np.ndarray, second_person: np.ndarray) -> dict[str, np.ndarray]:
    letters = _LETTER[flat.data]
    capitals = flat.per_text(_CAPITAL[flat.data]) / np.maximum(flat.per_text(letters), 1)
    marks = flat.per_text(_MARK[flat.data])
    # A disguised word has a digit or symbol between two letters.
    hidden = np.zeros(len(flat.data), bool)
    hidden[1:-1] = letters[:-2] & ~letters[1:-1] & letters[2:] & flat.inside[1:-1]
    disguised = np.diff(np.concatenate([[0], np.cumsum(hidden)])[np.append(flat.starts, len(flat.data))]) > 0
    flat.data = LOWER[flat.data]
    marked = np.zeros(len(flat.starts), bool)
    addressed = np.zeros(len(flat.starts), bool)
    for number, (words, hashes) in enumerate(_entries(flat)):
        marked[words] |= _contains(lexicon, hashes)
        if number == 0:
            addressed[words] = _contains(second_person, hashes)
    total = np.concatenate([[0], np.cumsum(addressed)])
    place, owner = np.arange(len(marked)), flat.owner()
    low = np.maximum(place - NEAR_WORDS, flat.words[owner])
    high = np.minimum(place + NEAR_WORDS + 1, flat.words[owner + 1])
    near = marked & (total[high] > total[low])
    count = np.maximum(np.diff(flat.words), 1)
    hits = flat.per_text_words(marked)
    return {
        "lexicon": hits / count,
        "lexicon_near_you": flat.per_text_words(near) / count,
        "capitals": capitals,
        "marks": marks / count,
        "disguised": flat.per_text_words(disguised) / count,
        "lexicon_any": np.minimum(hits, 5).astype(float),
    }


def score_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, score): calibrated probability that each whole text is toxic, one row per input row.

    Trained on at most ``limit`` rows of ``labels`` (doc_id, label 0 or 1) for
    which ``allowed`` holds; null labels are ignored, and an id that occurs more
    often counts once. If these rows hold only
    one label, or none, every score is that label, or zero.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1) & allowed)
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").dropDuplicates(["doc_id"]), "labelled")
    lexicon = learn_lexicon(labelled)
    features = saved(toxicity_features(docs, lexicon), "toxicity_features")
    seen = [row["label"] for row in labelled.select("label").distinct().collect()]
    if len(seen) < 2:
        return features.select("doc_id", F.lit(float(sum(seen))).alias("score"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    vectors = assembler.transform(features)
    training = assembler.transform(saved(toxicity_features(labelled, lexicon, "label"), "training_features")).coalesce(8)
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(training)
    raw = vector_to_array("probability")[1].alias("raw")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(trees.transform(training).select(raw, "label"))
    return curve.transform(trees.transform(vectors).select("doc_id", raw)).select("doc_id", F.col("prediction").alias("score"))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, labels, ~is_held_out(F.col("doc_id"), 3, 1)).select(
        "doc_id",
        is_held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
