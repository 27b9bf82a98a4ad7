"""Cheapest repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A repaired conversation is empty or alternates between user and assistant,
ends with the assistant, and may begin with one system turn. Turns may be
kept, given another role, deleted or inserted, each at a cost.

How far the turns read so far fit is one of four states, so a turn is a 4 x 4
table of cheapest costs from state to state, and consecutive turns combine by
min-plus products. Equal consecutive turns are collapsed to one run, which the
cached binary powers of its table cross in a few steps, however long it is.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.common_lines import SPACES

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3
SENTENCE_ENDS = (".", "!", "?")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to come next, and the state it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: What completing the conversation by insertions costs in each state.
TO_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
#: Positions in a long run are worked out for this many turns at a time.
BLOCK = 1024


def _steps(initial: str, fault: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that consume a turn in ``state``: (edit, cost, next state)."""
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    left = LEFT_TRUNCATED if fault == TRUNCATED else 0
    role, after = NEXT[state]
    if initial == role[0]:
        yield "K", left, after
    elif initial == "s" and state == START:
        yield "K", left, SYSTEM
    yield "R", REROLE + left, after


@lru_cache(maxsize=None)
def power(initial: str, fault: str | None, doublings: int) -> np.ndarray:
    """Cheapest costs from state to state over 2 ** ``doublings`` equal turns, insertions before them included."""
    if doublings:
        half = power(initial, fault, doublings - 1)
        return (half[:, :, None] + half[None, :, :]).min(axis=1)
    costs = np.full((4, 4), NEVER, np.int64)
    for state in range(4):
        reached, inserted = state, 0
        for _ in range(4):
            for _, cost, after in _steps(initial, fault, reached):
                costs[state, after] = min(costs[state, after], inserted + cost)
            reached, inserted = NEXT[reached][1], inserted + INSERT
    return costs


def cross(initial: str, fault: str | None, length: int, to_end: np.ndarray) -> np.ndarray:
    """Cheapest costs to the end from before a run of equal turns, given those from after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            to_end = (power(initial, fault, doublings) + to_end).min(axis=1)
    return to_end


@lru_cache(maxsize=100_000)
def edits(initial: str, fault: str | None, state: int, to_end: tuple[int, ...]) -> tuple[list[tuple[str, str | None]], int]:
    """The edits up to and including that of one turn, each with the role it gives, and the state after them.

    ``to_end`` has the costs from after the turn. Of equally cheap edits the
    first in the alphabet is taken, which makes the whole audit the first too.
    """
    before = cross(initial, fault, 1, np.array(to_end))
    made = []
    while not made or made[-1][0] == "I":
        role, inserted = NEXT[state]
        options = [(cost + to_end[after], edit, after) for edit, cost, after in _steps(initial, fault, state)]
        _, edit, state = min([*options, (INSERT + before[inserted], "I", inserted)])
        made.append((edit, role if edit in "IR" else None))
    return made, state


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn's first fault, without its text: (conv_id, turn, role, digest, initial, fault, repeated).

    A turn is blank without a character other than white space, a duplicate if
    a turn before has its role and text, and truncated if its last such
    character ends no sentence.
    """
    bare = F.btrim("text", F.lit(SPACES))
    before = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return (
        turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), bare.alias("bare"))
        .select(
            "conv_id", "turn", "role", "digest",
            F.substring("role", 1, 1).alias("initial"),
            F.when(F.col("bare") == "", BLANK).alias("blank"),
            F.when(~F.substring("bare", -1, 1).isin(*SENTENCE_ENDS), TRUNCATED).alias("truncated"),
        )
        .repartition("conv_id")
        .withColumn("repeated", F.row_number().over(before) > 1)
        .withColumn("fault", F.coalesce("blank", F.when(F.col("repeated"), DUPLICATE), "truncated"))
        .drop("blank", "truncated")
    )




def collapsed_runs(marked: DataFrame) -> DataFrame:
    """Runs of turns with equal role initial and fault, each with the costs to the end from after it.

    Turns are read from the last to the first, so those costs are known when a
    run is complete. A run stands at its first turn (turn, role, digest), and
    ``run`` numbers a conversation's runs upwards. A task holds one run at a time.
    """
    types = {name: marked.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = (
        f"conv_id {types['conv_id']}, turn {types['turn']}, role string, digest string, initial string, fault string, "
        "run bigint, length bigint, to_end array<bigint>"
    )
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, number = None, 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                same = run and row["conv_id"] == run["conv_id"]
                if same and (row["initial"], row["fault"]) == (run["initial"], run["fault"]):
                    run |= row | {"length": run["length"] + 1}
                    continue
                to_end = np.array(TO_END)
                if same:
                    to_end = cross(run["initial"], run["fault"], run["length"], np.array(run["to_end"]))
                if run:
                    done.append(run)
                number -= 1
                # Only differences matter, and small numbers repeat more often.
                run = row | {"run": number, "length": 1, "to_end": (to_end - to_end.min()).tolist()}
            yield pa.RecordBatch.from_pylist(done, fields)
        if run:
            yield pa.RecordBatch.from_pylist([run], fields)

    return (
        marked.sortWithinPartitions(*[F.desc(name) for name in ("conv_id", "turn", "role", "digest", "repeated")])
        .drop("repeated")
        .mapInArrow(runs, schema)
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs each conversation at the least cost.

    Returns conv_id, turn, edit, role, text, old_role, fault and cost. ``edit``
    is K (kept), R (given another role), D (deleted) or I (inserted, without
    text), and the repaired conversation is all rows but the deleted ones. Of
    equally cheap repairs, the one whose edits come first in the alphabet is
    taken. Turns are ordered by turn, null first, then role and text's digest;
    null roles and texts are empty, and turns without conversation belong
    together. Other columns are ignored. A conversation's rows come from one
    task in their order; a task holds single turns, however long the conversation.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    runs = collapsed_runs(marked_turns(plain))
    types = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = (
        f"conv_id {types['conv_id']}, turn {types['turn']}, edit string, role string, text string, "
        "old_role string, fault string, cost bigint"
    )
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, run, left = None, START, None, 0
        pending: deque[dict] = deque()
        ahead: list[np.ndarray] = []

        def inserted(role: str) -> dict:
            return {"conv_id": conversation, "edit": "I", "role": role, "text": "", "cost": INSERT}

        def completed() -> Iterator[dict]:
            at = state
            while TO_END[at]:
                role, at = NEXT[at]
                yield inserted(role)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != conversation:
                    done.extend(completed())
                    conversation, state = row["conv_id"], START
                if row["run"] is not None:
                    pending.append(row)
                    continue
                if not ahead:
                    if not left:
                        run = pending.popleft()
                        left = run["length"]
                    left -= (block := min(left, BLOCK))
                    ahead.append(cross(run["initial"], run["fault"], left, np.array(run["to_end"])))
                    while len(ahead) < block:
                        ahead.append(cross(run["initial"], run["fault"], 1, ahead[-1]))
                to_end = ahead.pop()
                made, state = edits(run["initial"], run["fault"], state, tuple((to_end - to_end.min()).tolist()))
                done.extend(inserted(role) for _, role in made[:-1])
                edit, role = made[-1]
                cost = DELETE if edit == "D" else REROLE * (edit == "R") + LEFT_TRUNCATED * (run["fault"] == TRUNCATED)
                own = {name: row[name] for name in ("conv_id", "turn", "text")}
                done.append(own | {"edit": edit, "role": role or row["role"], "old_role": row["role"], "fault": run["fault"], "cost": cost})
            yield pa.RecordBatch.from_pylist(done, fields)
        yield pa.RecordBatch.from_pylist(list(completed()), fields)

    texts = plain.withColumn("digest", F.md5("text"))
    return (
        runs.unionByName(texts, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "digest", F.asc_nulls_last("run"))
        .mapInArrow(repaired, schema)
    )


#: Pairs of role initials that may follow each other.
LEGAL = {"su", "ua", "au"}
FAULTS = (BLANK, DUPLICATE, TRUNCATED)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: its faults, the cost of repair, all edits, and a digest of the result.

    ``gaps`` counts numbers missing between the first and last turn, and
    ``illegal`` neighbours whose roles can't follow each other before repair.
    """
    names = ("gaps", *FAULTS, "illegal", "cost")
    conversation_type = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conversation_type}, {', '.join(f'{name} bigint' for name in names)}, audit string, repaired_sha256 string"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None

        def closed() -> dict:
            return report | {"audit": "".join(report["audit"]), "repaired_sha256": report["repaired_sha256"].hexdigest()}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if not report or row["conv_id"] != report["conv_id"]:
                    if report:
                        done.append(closed())
                    report = {"conv_id": row["conv_id"], **dict.fromkeys(names, 0), "audit": [], "repaired_sha256": hashlib.sha256()}
                    last_turn, last_role, separator = None, None, ""
                report["cost"] += row["cost"]
                report["audit"].append(row["edit"])
                if row["edit"] != "D":
                    report["repaired_sha256"].update(f"{separator}{row['role']}:{row['text']}".encode())
                    separator = "\n"
                if row["edit"] == "I":
                    continue
                if row["fault"]:
                    report[row["fault"]] += 1
                if last_role is not None:
                    report["illegal"] += last_role[:1] + row["old_role"][:1] not in LEGAL
                last_role = row["old_role"]
                if row["turn"] is not None:
                    if last_turn is not None:
                        report["gaps"] += max(0, row["turn"] - last_turn - 1)
                    last_turn = row["turn"]
            yield pa.RecordBatch.from_pylist(done, fields)
        if report:
            yield pa.RecordBatch.from_pylist([closed()], fields)

    return repaired.mapInArrow(reported, schema)
