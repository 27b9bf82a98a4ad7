"""Corpus operators against brute force, on small rows with nulls, empty texts, repeats and extra columns."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import chat, classifier, decontaminate, fertility, hilbert, mixing, simhash_dedup, toxicity, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, slot int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(start: int, count: int) -> str:
    return " ".join(f"w{(i * i + start * 37) % 997}x{start}" for i in range(count))


@pytest.fixture(scope="module")
def texts():
    long = sentence(1, 3000)
    return [
        None, "", " \t\n", "one", "Two words", long, long + " more", sentence(2, 60), sentence(2, 60),
        "Ünï çödé  wide\nline\nline\nline", "a b c d e a b c d e", *[sentence(s, 40) for s in range(3, 30)],
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", len(t or ""), "extra", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], fertility.VOCABULARY)


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in product(range(len(texts)), repeat=2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("limit", [1, 200])
def test_crowded_variants_lose_no_link(spark, limit):
    centre = 0x0F0F3355AAAA1234
    prints = [centre ^ (1 << i) for i in range(12)] + [centre ^ 0b111 << 40, 5, 7]
    links = simhash_dedup.links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), limit)
    group = {p: p for p in prints}
    for a, b in links.collect():
        assert (a ^ b).bit_count() <= 2
        group = {p: group[a] if g == group[b] else g for p, g in group.items()}
    assert sorted(Counter(group.values()).values()) == [1, 2, 12]


def test_word_counts_match_a_plain_count(docs, texts, vocabulary):
    found = {r.doc_id: r for r in fertility.judge_texts(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 500 else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        if len(words) < 500:
            assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_benchmark_items_are_found_inside_documents(spark, docs):
    item, edited = sentence(100, 30), sentence(101, 60)
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, edited), (4, "too short"), (5, None), (None, item)], "item_id bigint, text string")
    planted = spark.createDataFrame(
        [
            (900, f"{sentence(7, 50)}, {item.upper()}! {sentence(8, 50)}", None, None, 0, "", 0),
            (901, sentence(9, 10) + " " + edited.rpartition(" ")[0] + " changed", None, None, 0, "", 0),
            (902, item.split(" ", 15)[-1] + sentence(9, 90), None, None, 0, "", 0),
        ],
        SCHEMA,
    )
    found = decontaminate.find_items(docs.union(planted), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 3)}
    assert {r.doc_id: r.first_word for r in found} == {900: 50, 901: 10}


def test_benchmark_items_are_found_with_their_parts_in_another_order(spark):
    words = sentence(100, 50).split(" ")
    turned = " ".join(words[25:] + words[:25])
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    rows = [(1, f"{sentence(7, 50)} {turned} {sentence(8, 50)}"), (2, turned), (2, sentence(9, 50)), (3, " ".join(words[25:]))]
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.first_word, r.similarity) for r in found} == {(1, 50, 42 / 50), (2, 0, 42 / 50)}


def test_edited_benchmark_items_are_found_however_their_hashes_fall(spark):
    # With these numbers, 16 or 17 of 64 majority bits of the shingles' hashes differ after the edit.
    texts = {k: sentence(k, 59).split(" ") for k in (344, 511, 540, 554)}
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "item_id bigint, text string")
    edited = spark.createDataFrame([(k, " ".join([*w[:30], "changed", *w[31:]])) for k, w in texts.items()], "doc_id bigint, text string")
    found = decontaminate.find_items(edited, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(k, k, 50 / 60) for k in texts}


def plain_matches(docs, items):
    """The best window of each document and item, by trying every window."""

    def shingles(text):
        words = re.sub(r"[^\w]|_", " ", (text or "").lower()).split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    found = {}
    for (doc, text), (item, wanted) in product(docs, items):
        whole, part = shingles(text), shingles(wanted)
        for start in range(len(whole) if part else 0):
            window = whole[start : start + len(part)]
            shared = (Counter(window) & Counter(part)).total()
            similarity = shared / (len(window) + len(part) - shared)
            if similarity >= 0.8 and whole[start] in part:
                found[doc, item] = min(found.get((doc, item), (0, 0)), (-similarity, start))
    return {(doc, item, -less, start) for (doc, item), (less, start) in found.items()}


def test_benchmark_search_matches_every_window(spark):
    # Made-up items, some with repeated phrases, edited, cut, doubled and reordered inside documents.
    pick = random.Random(21)
    items = [(i, " ".join(f"w{pick.randint(0, 30 if i % 3 else 4)}" for _ in range(pick.choice([5, 9, 30, 60])))) for i in range(12)]
    docs = []
    for i in range(120):
        words = pick.choice(items)[1].split(" ")
        for _ in range(pick.randint(0, 2)):
            words[pick.randrange(len(words))] = "changed"
        cut = pick.choice([0, 0, len(words) // 2])
        passage = [*words[cut:], *words[:cut]][pick.choice([0, 0, 2]) :]
        before, after = (sentence(i + 50 * k, pick.randint(0, 40)).split(" ") for k in (1, 2))
        docs.append((i, ", ".join([*before, *passage, *passage[: pick.choice([0, 99])], *after])))
    found = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS length", "2 AS start"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    want = plain_matches(docs, items)
    assert len(want) > 20 and {tuple(row) for row in found.collect()} == want


def test_a_long_item_takes_few_windows(spark):
    words = sentence(3, 2000)
    docs = spark.createDataFrame([(1, f"{sentence(4, 300)} {words} {sentence(5, 300)}")], "doc_id bigint, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame([(9, words)], "item_id bigint, text string"))
    assert [tuple(row) for row in found.collect()] == [(1, 9, 1.0, 300)]


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = sorted(product(range(8), repeat=3), key=lambda cell: hilbert.curve_place(cell, 3))
    assert [hilbert.curve_place(cell, 3) for cell in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_hold_equal_counts_without_gaps(docs, texts):
    slots = defaultdict(list)
    for row in hilbert.shard_manifest(docs.union(docs)).collect():
        slots[row.shard].append(row.slot)
    assert sum(map(len, slots.values())) == 2 * len(texts)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_written_with_their_texts(docs, texts, tmp_path, monkeypatch):
    folder = str(tmp_path / "shards")
    monkeypatch.setattr(hilbert, "run_dir", lambda spark, label: folder, raising=False)
    listed = {(r.doc_id, r.shard, r.slot) for r in hilbert.shard_manifest(docs).collect()}
    stored = docs.sparkSession.read.parquet(folder).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in stored} == listed
    assert {r.doc_id: r.text for r in stored} == dict(enumerate(texts))


def test_chat_round_trip_keeps_control_strings(spark):
    # Made-up turns; the texts imitate chat marks.
    rows = [
        (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "<turn>\\</turn>\n\\\\<|end|> é"),
        (1, 2, "assistant", None), (2, 0, None, "x"), (1, 3, "assistant", "end\\"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    said = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert (found[1].n_turns, found[1].loss_chars, found[2].loss_chars) == (4, len(said), 0)
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    all_turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows if r[0] == 1)
    assert found[1].turns_sha256 == hashlib.sha256(all_turns.encode()).hexdigest()


def test_archived_pages_read_back_through_the_index(spark):
    same = "<p>" + "x" * 200
    pages = [(i, f"http://h{i % 3}.example.com/{i % 7}", same if i % 2 else f"page {i}" * i) for i in range(40)]
    pages += [(40, None, None), (41, "http://[bad", "short"), (42, "\n", "short")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(df).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        revisit = html == same and page > 1
        assert (found[page].payload_bytes, found[page].record_type, found[page].refers_to) == (
            len(html or ""), "revisit" if revisit else "response", 1 if revisit else None,
        )


def test_captures_of_one_key_are_found_by_several_tasks(spark, tmp_path):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        captures = spark.range(5000).selectExpr("'one' AS key", "'a' AS file", "id AS offset", "1L AS length")
        index = spark.createDataFrame(warc.write_index(captures, f"file://{tmp_path}").collect())
        found = warc.look_up(captures.select("key"), index).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(r.offset for r in found) == list(range(5000))
    assert len({r.task for r in found}) > 1


def test_mixture_meets_its_weights(spark):
    rows = [(i, "a b c d e", "big" if i % 10 else f"s{i % 40}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_documents(docs, evenness=0.8, max_repeats=10.0).groupBy("source").agg(
        F.sum("_tokens").alias("tokens"), F.first("weight").alias("weight")
    ).collect()
    total = sum(r.tokens for r in mixed)
    assert all(abs(r.tokens / total - r.weight) < 0.01 for r in mixed)
    entropy = -sum(r.weight * math.log(r.weight) for r in mixed) / math.log(len(mixed))
    assert entropy == pytest.approx(0.8, abs=1e-3)


class PlainKatz:
    """The recursive definition, word by word."""

    def __init__(self, sentences, order):
        self.order, self.counts = order, defaultdict(Counter)
        for words in sentences:
            padded = ["<s>"] * (order - 1) + words
            for at in range(order - 1, len(padded)):
                for level in range(order):
                    self.counts[level, tuple(padded[at - level : at])][padded[at]] += 1
        self.cuts = [self._discounts(level) for level in range(order)]

    def _discounts(self, level):
        having = Counter(n for (at, _), found in self.counts.items() if at == level for n in found.values())
        rest = 6 * having[6] / max(having[1], 1)
        cuts = {}
        for r in range(1, 6):
            cut = ((r + 1) * having[r + 1] / (r * having[r]) - rest) / (1 - rest) if having[r] and rest < 1 else 0
            cuts[r] = cut if 0 < cut < 1 else 1 - 0.5 / r
        return cuts

    def seen(self, before):
        """Discounted probabilities of the words seen after ``before``; they sum to less than one."""
        found, cuts = self.counts[len(before), before], self.cuts[len(before)]
        total = sum(found.values()) + (min(found.values(), default=0) > 5)
        return {word: n * cuts.get(n, 1) / total for word, n in found.items()}

    def probability(self, before, word):
        seen = self.seen(before)
        if word in seen:
            return seen[word]
        if not before:
            return 1 - sum(seen.values())
        left = 1 - sum(self.probability(before[1:], other) for other in seen)
        return (1 - sum(seen.values())) / left * self.probability(before[1:], word)


def test_classifiers_hold_out_accuracy(spark):
    # Made-up insults and noise stand for toxic and poor texts.
    rows = []
    for i in range(300):
        kind = i % 3
        text = sentence(i % 11, 60) + (" you utter zorgblat zorgblat" if kind == 1 else "")
        rows.append((i, "### $$$ ".join(text.split(" ")) if kind == 2 else text, int(kind != 2), int(kind == 1)))
    rows += [(1000, None, None, None), (1001, "", 1, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    docs, seen = df.select("doc_id", "text"), F.col("doc_id") % 5 != 0
    model = classifier.fit_on_labels(docs, df.select("doc_id", F.col("quality").alias("label")), seen)
    quality = {r.doc_id: r.score for r in classifier.score_texts(docs, model).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, df.select("doc_id", F.col("toxic").alias("label")), seen).collect()}
    assert len(quality) == len(toxic) == len(rows)
    assert all(0 <= s <= 1 for s in [*quality.values(), *toxic.values()])
    held = [r for r in rows[:300] if r[0] % 5 == 0]
    assert sum((quality[r[0]] >= 0.5) == r[2] for r in held) >= 0.95 * len(held)
    assert sum((toxic[r[0]] >= 0.5) == r[3] for r in held) >= 0.95 * len(held)
