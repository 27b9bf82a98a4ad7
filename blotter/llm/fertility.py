"""Quality rules from how a public tokenizer vocabulary cuts a text.

Text in the language a vocabulary knows is cut into few, long and varied
tokens. Markup, codes, capitals and random characters need more tokens per
character, tokens that hold only part of a character, or the same few tokens
again and again. What is usual differs by language, so each language has its
own band, taken from the corpus itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.flattext import FlatTexts, mix, runs
from blotter.session import saved
from blotter.llm.tokens import encode

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

# A text is rejected when a measure lies this many times the usual deviation
# (the median distance from the language's median) outside the usual value.
BAND_WIDTH = 6.0
# Short texts vary more, so they are compared with texts of similar length: up to this many
# doublings of the number of characters, each has bands of its own.
LENGTH_CLASSES = 8

_MEASURES = ("chars_per_token", "partial_share", "evenness")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer at ``path`` and, for each id, whether it holds only part of a character."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        try:
            token.decode("utf-8")
        except UnicodeDecodeError:
            partial[rank] = True
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), partial


def measure_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Word and token measures of each whole text, one row per input row.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_tokens, chars_per_token, partial_share (tokens that hold
    only part of a character) and evenness (token entropy over its maximum for
    that many tokens). A null or empty text has zero counts and null measures.
    ``vocabulary`` is a tiktoken rank file that every executor can open.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, partial = _encoding(vocabulary)
        for batch in batches:
            for part, texts in runs(batch):
                columns = {"doc_id": part.column("doc_id"), "lang": part.column("lang")}
                columns |= _word_counts(FlatTexts(texts)) | _token_measures(texts, encoding, partial)
                yield pa.RecordBatch.from_pydict(columns)

    ids = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(
        measured,
        f"doc_id {ids}, lang string, {counts}, n_tokens bigint, "
        "chars_per_token double, partial_share double, evenness double",
    )


def _word_counts(flat: FlatTexts) -> dict[str, np.ndarray]:
    characters = flat.inside & ((flat.data & 0xC0) != 0x80)
    symbols = np.isin(flat.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    return {
        "n_words": np.diff(flat.words),
        "word_chars": flat.per_text(characters),
        "n_symbols": flat.per_text(symbols),
        "n_dup_lines": _repeated_lines(flat),
        "n_repeat_words": _repeated_words(flat),
    }


def _repeated_lines(flat: FlatTexts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(flat.data == ord("\n"))
    starts = np.unique(np.concatenate([breaks + 1, flat.bounds[:-1]]))
    starts = starts[starts < len(flat.data)]
    owner = np.searchsorted(flat.bounds, starts, "right") - 1
    # A line ends at the next break or where its text ends.
    ends = np.minimum(np.append(breaks, len(flat.data))[np.searchsorted(breaks, starts)], flat.bounds[owner + 1])
    worded = np.searchsorted(flat.starts, ends) > np.searchsorted(flat.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    keys = mix(flat.hashes(starts, ends) + owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(owner[again], minlength=len(flat))


def _repeated_words(flat: FlatTexts) -> np.ndarray:
    """Words that lie in a window of words found twice or more in their text."""
    owner = flat.owner()
    if len(owner) < WINDOW_WORDS:
        return np.zeros(len(flat), np.int64)
    words = flat.hashes(flat.starts, flat.ends)
    count = len(words) - WINDOW_WORDS + 1
    keys = owner[:count].astype(np.uint64)
    for k in range(WINDOW_WORDS):
        keys = mix(keys + words[k : k + count])
    whole = np.flatnonzero(owner[:count] == owner[WINDOW_WORDS - 1 :])
    ordered = np.sort(keys[whole])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words), bool)
    if len(repeated):
        found = np.minimum(np.searchsorted(repeated, keys[whole]), len(repeated) - 1)
        at = whole[repeated[found] == keys[whole]]
        for k in range(WINDOW_WORDS):
            covered[at + k] = True
    return flat.per_text_words(covered)


def _token_measures(texts: pa.Array, encoding: tiktoken.Encoding, partial: np.ndarray) -> dict[str, object]:
    n_tokens, length, share, evenness = [], [], [], []
    for text in texts.to_pylist():
        tokens = encode(encoding, text)
        total = len(tokens)
        n_tokens.append(total)
        if not total:
            length.append(None), share.append(None), evenness.append(None)
            continue
        ordered = np.sort(tokens)
        counts = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
        entropy = np.log2(total) - (counts * np.log2(counts)).sum() / total
        length.append(len(text) / total)
        share.append(float(partial[tokens].mean()))
        evenness.append(float(entropy / np.log2(total)) if total > 1 else 1.0)
    return {
        "n_tokens": pa.array(n_tokens, pa.int64()),
        "chars_per_token": pa.array(length, pa.float64()),
        "partial_share": pa.array(share, pa.float64()),
        "evenness": pa.array(evenness, pa.float64()),
    }


def length_class() -> Column:
    """How often the number of characters in words can be halved, up to LENGTH_CLASSES."""
    return F.least(F.floor(F.log2(F.greatest("word_chars", F.lit(1)))), F.lit(LENGTH_CLASSES)).cast("int")


def language_bands(measures: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """The accepted range of each measure per language and length class, from all texts with tokens.

    The deviation is never taken as less than 2% of the median or 0.005, so
    that a language whose texts are nearly alike doesn't reject the rest.
    """
    group = [F.col("lang").alias("band_lang"), length_class().alias("band_class")]
    usual = measures.where("n_tokens > 0").select("*", *group)
    middle = usual.groupBy(F.col("band_lang").alias("lang"), F.col("band_class").alias("class")).agg(
        *[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_middle") for m in _MEASURES]
    )
    same = usual["band_lang"].eqNullSafe(middle["lang"]) & (usual["band_class"] == middle["class"])
    spread = (
        usual.join(middle, same)
        .groupBy("band_lang", "band_class", *[f"{m}_middle" for m in _MEASURES])
        .agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_middle")), 0.5, 1000).alias(m) for m in _MEASURES])
    )
    sides = []
    for m in _MEASURES:
        reach = width * F.greatest(F.col(m), 0.02 * F.col(f"{m}_middle"), F.lit(0.005))
        sides += [(F.col(f"{m}_middle") - reach).alias(f"{m}_low"), (F.col(f"{m}_middle") + reach).alias(f"{m}_high")]
    return spread.select("band_lang", "band_class", *sides)


def judge_texts(docs: DataFrame, vocabulary: str, width: float = BAND_WIDTH) -> DataFrame:
    """Measures of each text with two verdicts: ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words lie in
    repeated five-word windows. ``kept``: the text passes that, and its
    characters per token, share of partial characters and token evenness lie
    within the bands of texts in its language and of similar length. Texts
    without a language share bands. Measures are computed once; only they are
    read again.
    """
    measures = saved(measure_texts(docs, vocabulary), "token_measures")
    bands = saved(language_bands(measures, width), "language_bands")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = (
        F.col("chars_per_token").between(F.col("chars_per_token_low"), F.col("chars_per_token_high"))
        & (F.col("partial_share") <= F.col("partial_share_high"))
        & (F.col("evenness") >= F.col("evenness_low"))
    )
    return (
        measures.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")) & (length_class() == F.col("band_class")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_tokens", *_MEASURES,
        )
    )


def text_verdicts(spark, data_dir: str) -> DataFrame:
    """Every document's word counts, token measures and whether the rules keep it."""
    return judge_texts(
        spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
