"""Chat turns as token ids with a loss mask.

Each piece of a turn is encoded on its own, and reserved ids beyond the
vocabulary are spliced in between, so text can never become a control token.
Control strings inside a text are still escaped, so that the text form of a
conversation stays unambiguous too; decoding takes the escapes out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import encode

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A turn reads "<turn>role<text>content</turn>\n"; the marks are the reserved ids, in this order.
MARKS = ("<turn>", "<text>", "</turn>\n")
# Strings that this or other chat formats give a meaning to.
CONTROL = re.compile(r"</?turn>|<text>|<\|\w+\|>|### \w+:")
LEARNED_ROLE = "assistant"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def escape(text: str) -> str:
    """Double every backslash and put one before each control string."""
    return CONTROL.sub(lambda found: "\\" + found[0], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each turn: (conv_id, turn, token_ids, loss_mask).

    A conversation is its rows' ids one after the other, ordered by turn and,
    for turns with the same number, by ids. ``loss_mask`` is true for the
    content of LEARNED_ROLE. Null roles and texts are empty, and turns without
    a conversation belong together. ``vocabulary`` is
    a tiktoken rank file that every executor can open.
    """

    def assembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary)
        first_mark = encoding.max_token_value + 1
        marks = [np.array([first_mark + i], np.int32) for i in range(len(MARKS))]
        for batch in batches:
            if batch.empty:
                continue
            pieces: list[np.ndarray] = []
            learned: list[bool] = []
            for role, text in zip(batch["role"], batch["text"]):
                parts = [encode(encoding, escape(part)).astype(np.int32) for part in (role, text)]
                pieces += [marks[0], parts[0], marks[1], parts[1], marks[2]]
                learned += [False, False, False, role == LEARNED_ROLE, False]
            # Where each piece starts, and a mask that rises where a learned piece starts and falls where it ends.
            ends = np.cumsum([len(piece) for piece in pieces])
            steps = np.zeros(ends[-1] + 1, np.int8)
            spoken = np.flatnonzero(learned)
            np.add.at(steps, ends[spoken - 1], 1)
            np.add.at(steps, ends[spoken], -1)
            mask = np.cumsum(steps[:-1]) > 0
            cuts = ends[len(MARKS) + 1 :: len(MARKS) + 2][:-1]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "turn": batch["turn"],
                    "token_ids": np.split(np.concatenate(pieces), cuts),
                    "loss_mask": np.split(mask, cuts),
                }
            )

    # As text, large numbers stay exact beside nulls.
    numbers = [F.col(name).cast("string").alias(name) for name in ("conv_id", "turn")]
    plain = turns.select(*numbers, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    formatted = plain.mapInPandas(assembled, "conv_id string, turn string, token_ids array<int>, loss_mask array<boolean>")
    typed = [F.col(name).cast(turns.schema[name].dataType).alias(name) for name in ("conv_id", "turn")]
    return formatted.select(*typed, "token_ids", "loss_mask")


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Decode formatted turns and summarise each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (of all text under the loss mask),
    and formatted_chars (of the text form, marks and escapes included). A
    conversation's turns stream through one task in order; only its running
    digests are kept, however long it is.
    """

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary)
        first_mark = encoding.max_token_value + 1
        current: dict | None = None
        for batch in batches:
            done = []
            for conversation, ids, mask in zip(batch["conv_id"], batch["token_ids"], batch["loss_mask"]):
                if current is None or current["conv_id"] != conversation:
                    if current:
                        done.append(_closed(current))
                    current = {
                        "conv_id": conversation, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                        "loss_sha256": hashlib.sha256(), "formatted_chars": 0,
                    }
                opened, parted, closed = np.flatnonzero(ids >= first_mark)
                written = [encoding.decode(ids[a + 1 : b].tolist()) for a, b in ((opened, parted), (parted, closed))]
                role, text = map(unescape, written)
                loss = unescape(encoding.decode(ids[mask.astype(bool)].tolist()))
                current["n_turns"] += 1
                current["turns_sha256"].update(f"{role}\n{text}\n".encode())
                current["loss_chars"] += len(loss)
                current["loss_sha256"].update(loss.encode())
                current["formatted_chars"] += sum(map(len, written)) + sum(map(len, MARKS))
            if done:
                yield pd.DataFrame(done)
        if current:
            yield pd.DataFrame([_closed(current)])

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "token_ids")
        .withColumn("conv_id", F.col("conv_id").cast("string"))
        .mapInPandas(
            digested,
            "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
        .withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))
    )


def _closed(state: dict) -> dict:
    return {name: value.hexdigest() if name.endswith("sha256") else value for name, value in state.items()}


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format all conversations and summarise what the formatted tokens say."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_back(format_turns(turns, path), path)
