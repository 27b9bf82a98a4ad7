"""Turn repair, common lines and the filter audit against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from blotter.llm import common_lines, filter_audit, turn_repair

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BIG = 2**53 + 1


def _plain_report(turns):
    """A conversation's report by trying every edit of every turn."""
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.md5((t[2] or "").encode()).hexdigest())
    rows = [(t, r or "", x or "") for t, r, x in sorted(turns, key=key)]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(i, state, inserts):
        """The least (cost, edits, output) from turn i on; states are what stands before: '', s, u or a."""
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        follow = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]

        def option(cost, edit, line, *then):
            rest = best(*then)
            if rest:
                found.append((cost + rest[0], edit + rest[1], (*line, *rest[2])))

        if inserts < 3:
            option(3, "I", [f"{name}:"], i, follow, inserts + 1)
        if i < len(rows):
            _, role, text = rows[i]
            option(4, "D", [], i + 1, state, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                if role[:1] == follow or (role[:1] == "s" and not state):
                    option(more, "K", [f"{role}:{text}"], i + 1, role[:1], 0)
                option(3 + more, "R", [f"{name}:{text}"], i + 1, follow, 0)
        return min(found, default=None)

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    count = Counter(faults)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        count["blank"], count["duplicate"], count["truncated"],
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up turns: every kind of fault, null and repeated turn numbers, and ids beyond 2 ** 53.
    pick = random.Random(11)
    rows = [
        (conv, pick.choice([None, *range(8)]), pick.choice(["user", "assistant", "system", "tool", None]),
         pick.choice(["Yes.", "No!", "Well", " \t", "", None, f"Again {pick.random()}?"]))
        for conv in [None, *range(BIG, BIG + 150)]
        for _ in range(pick.randint(1, 9))
    ]
    whole = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(6)]
    by_conversation = defaultdict(list)
    for conv, *turn in rows + whole:
        by_conversation[conv].append(turn)
    df = spark.createDataFrame(rows + whole, TURN_SCHEMA).selectExpr("*", "1 AS run", "'x' AS digest")
    found = {row[0]: tuple(row)[1:] for row in turn_repair.repair_report(turn_repair.repaired_turns(df)).collect()}
    assert found == {conv: _plain_report(turns) for conv, turns in by_conversation.items()}
    assert found[7][5:7] == (0, "KKKKKK")


def test_long_runs_are_crossed_in_blocks(spark, monkeypatch):
    # A made-up conversation of only user turns; every second one costs an insertion or another role.
    rows = [(1, i, "user", f"Turn {i}.") for i in range(80)]
    report = _plain_report([row[1:] for row in rows])
    monkeypatch.setattr(turn_repair, "BLOCK", 7)
    df = spark.createDataFrame(rows, TURN_SCHEMA)
    assert tuple(turn_repair.repair_report(turn_repair.repaired_turns(df)).first())[1:] == report


def test_no_turns_give_no_report(spark):
    empty = spark.createDataFrame([], TURN_SCHEMA)
    assert turn_repair.repair_report(turn_repair.repaired_turns(empty)).collect() == []


def _made_up_documents():
    pick = random.Random(4)
    shared = ["All rights reserved", "  MENU\t", "Élan ", "a|b", "short"]
    texts = [
        "\n".join(pick.choice([*shared, f"own {pick.random()}", "", "menu"]) for _ in range(pick.randint(1, 9)))
        for _ in range(60)
    ]
    texts += [None, "", "\n\n", " " * 1_200_000 + "end", "menu\n" * 3_000, "word " * 250, "WORD other " * 150, texts[0], texts[0], texts[1]]
    ids = [None if i % 17 == 3 else i // 2 if i < 6 else i for i in range(len(texts))]
    return list(zip(ids, texts))


def test_common_lines_go_from_every_document(spark):
    rows = _made_up_documents()
    lower = str.maketrans(common_lines.UPPER, common_lines.LOWER)
    key = lambda line: line.strip(common_lines.SPACES).translate(lower)
    held = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 10]
        want[i, "\n".join(kept), "tag", len(lines), len(lines) - len(kept)] += 1
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("doc_id", "text", "'tag' AS id", "9 AS n_lines")
    assert Counter(map(tuple, common_lines.without_common_lines(df, 10).collect())) == want
    assert common_lines.without_common_lines(df.limit(0)).collect() == []


def _plain_audit(rows, labels):
    """The audit by applying the filters in every order to every document."""
    first = {}
    for i, _, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(text or "", i)
    parts, taken = defaultdict(list), set()
    for i, source, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            letter
            for letter, test in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": text in taken,
            }.items()
            if test
        }
        taken.add(text)
        parts[source or ""].append((failed, *labels.get(i, (0, 0))))
    for part, docs in parts.items():
        out, total = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                total[letter] += len(removed)
                fails = sum(letter in d[0] for d in docs)
                alone = sum(d[0] == {letter} for d in docs)
                out.append([part, "".join(order), step, len(left), len(removed), fails - len(removed), alone,
                            sum(d[1] for d in removed), sum(d[2] for d in removed)])
        yield from ((*row, total[row[1][row[2] - 1]]) for row in out)


def test_filter_audit_matches_every_order(spark):
    pick = random.Random(8)
    rows = [(i, pick.choice(["web", "books", None, ""]), text) for i, text in _made_up_documents()]
    labels = [(i, pick.randint(0, 1), pick.randint(0, 1)) for i, *_ in rows if i is not None and i > 5 and i % 3]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").selectExpr("*", "1 AS part", "2 AS failed")
    marks = spark.createDataFrame([*labels, (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failure_counts(docs, marks.union(marks)))
    want = set(_plain_audit(rows, {i: (good, toxic) for i, good, toxic in labels}))
    assert {tuple(row) for row in found.collect()} == want
    assert filter_audit.interactions(filter_audit.failure_counts(docs.limit(0), marks)).collect() == []


@pytest.mark.parametrize("filters", [1, 2, 3])
def test_intervals_send_each_failing_document_to_one_step(filters):
    counts = np.eye(1 << filters, dtype=int)
    at_any_step = filter_audit.removals(counts, filters).sum(axis=0)
    assert (at_any_step == [0, *[1] * ((1 << filters) - 1)]).all()
