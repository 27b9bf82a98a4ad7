"""Tokenizing texts of any length and form."""

from __future__ import annotations

import re

import numpy as np
import tiktoken

# The tokenizer's pattern gives up on about a million white-space characters in a row.
_LONG_SPACE = re.compile(r"\s{100000}")


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The token ids of a whole text; very long white space is encoded in pieces."""
    cuts = [found.end() for found in _LONG_SPACE.finditer(text)]
    if not cuts:
        return encoding.encode_to_numpy(text, disallowed_special=())
    pieces = [text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)])]
    return np.concatenate([encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces])
