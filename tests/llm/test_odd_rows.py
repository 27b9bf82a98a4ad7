"""Corpus operators on null, repeated and large ids, clashing column names, and very long white space."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import chat, classifier, fertility, hilbert, mixing, simhash_dedup, toxicity, warc

BIG = 2**53 + 1
#: Names that operators might use for columns of their own.
CLASHING = ("score", "weight", "place", "epoch", "_start", "_source", "_tokens", "part", "key", "name", "doc", "rows", "total", "spread")


def _words(start, count=60):
    return " ".join(f"w{(i * i + start * 37) % 997}x{start}" for i in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    # A third of the ids is null and some are repeated, with equal and with other texts.
    rows = [(None if i % 3 == 0 else i // 2, _words(i), f"s{i % 2}", "en", 300 + i) for i in range(60)]
    rows += [rows[1], rows[1], (rows[1][0], _words(99), "s1", None, None), (None, rows[1][1], "s1", "en", 1), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    return df.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


def _counted(df):
    return Counter(tuple(row) for row in df.collect())


def test_near_copies_go_by_row(spark, odd_docs):
    kept = simhash_dedup.distinct_documents(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    texts = Counter(row.text for row in kept.collect())
    assert texts == Counter({row.text for row in odd_docs.select("text").distinct().collect()})


def test_stages_keep_columns_of_any_name(spark, odd_docs, tmp_path):
    labels = [(i, i % 2, 0) for i in range(30)] * 2
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _words(500)), (None, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = _counted(odd_docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, str(tmp_path))
        assert kept.columns == odd_docs.columns, name
        assert set(_counted(kept)) <= set(whole), name
    assert corpus_pipeline.STAGES[-1][1](spark, odd_docs, str(tmp_path)).count() == odd_docs.count()
    assert hilbert.write_shards(odd_docs, str(tmp_path / "shards")).select("_start", "doc_id").count() == odd_docs.count()


def test_mixing_spreads_documents_without_ids(spark):
    rows = [(None if i % 2 else 1, f"a b c d e{i}", "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_documents(docs, evenness=0.8).groupBy("source").agg(F.sum("_tokens").alias("n"), F.first("weight").alias("weight")).collect()
    assert sum(row.n for row in mixed) == pytest.approx(20_000, rel=0.01)
    assert all(abs(row.n / 20_000 - row.weight) < 0.01 for row in mixed)


def test_sources_with_a_common_beginning_lie_in_different_bands(spark):
    names = spark.createDataFrame([(f"commoncrawl-20{year}",) for year in (23, 24) for _ in range(50)] + [(None,)], "name string")
    bands = {row.name: row.band for row in hilbert.category_bands(names).collect()}
    assert bands["commoncrawl-2023"] < bands["commoncrawl-2024"] and bands[None] == 0


def test_a_repeated_labelled_id_counts_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 4, f"{_words(i)} {'zorgblat' if i % 2 else ''}") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i % 4, i % 2) for i in range(12)], "doc_id bigint, label int")
    sizes = []
    train = classifier.train
    monkeypatch.setattr(classifier, "train", lambda rows, marks: sizes.append(len(rows)) or train(rows, marks))
    classifier.fit_on_labels(docs, labels, F.lit(True))
    assert sizes == [4]
    assert toxicity.score_toxicity(docs, labels, F.lit(True)).count() == 40


def test_large_and_null_ids_stay_exact(spark):
    # Made-up turns and pages.
    turns = spark.createDataFrame([(i, t, "user", "x") for i in (BIG, None) for t in (BIG, None, 1)], "conv_id bigint, turn bigint, role string, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], chat.VOCABULARY)
    assert {(row.conv_id, row.n_turns) for row in chat.conversation_digests(turns).collect()} == {(BIG, 3), (None, 3)}
    assert {row.turn for row in chat.format_turns(turns, vocabulary).collect()} == {BIG, None, 1}
    pages = spark.createDataFrame([(i, "u", "y" * 200) for i in (BIG + 1, BIG, None)] + [(None, None, None)], "page_id bigint, url string, html string")
    found = Counter((row.page_id, row.record_type, row.refers_to) for row in warc.archive_pages(pages).collect())
    assert found == Counter([(BIG, "response", None), (BIG + 1, "revisit", BIG), (None, "revisit", BIG), (None, "response", None)])


def test_a_million_spaces_are_tokenized(spark):
    text = "a" + " " * 1_200_000 + "b " * 20
    turns = spark.createDataFrame([(1, 1, "assistant", text)], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(turns).first().loss_chars == len(text)
    docs = spark.createDataFrame([(1, text, None)], "doc_id bigint, text string, lang string")
    assert fertility.judge_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], fertility.VOCABULARY)).first().n_words == 21


def test_short_texts_are_judged_among_short_ones(spark):
    # Made-up short texts: English-like ones, and one of letters that the tokenizer cuts into bytes.
    rows = [(i, " ".join(["the house on that hill is old and the road was long".split(" ")[(i + k) % 12] for k in range(11)]), "en") for i in range(40)]
    rows.append((99, " ".join("".join(chr(0x1240 + 4 * i + k) for k in range(4)) for i in range(11)), "en"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    judged = {row.doc_id: row for row in fertility.judge_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], fertility.VOCABULARY)).collect()}
    assert all(judged[i].kept for i in range(40)) and not judged[99].base_failed and not judged[99].kept
