"""Text helpers: missing-value tokens, white space stripping, title case."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value tokens of the cleaning job, matched exactly
# (case and white space significant); any of them reads as null.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leading or trailing Unicode white space, plus the file/group/record/unit
# separators U+001C..U+001F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A character that is not a cased letter, and the zero-width point after one.
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_AFTER_UNCASED = f"(?<={_UNCASED})"
# Marks word starts for initcap; text already holding it takes the slower path.
_WORD_MARK = "\u0001"


def null_tokens(col: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null a text value that equals one of ``tokens`` exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space from both ends, keeping inner spacing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Title-case text the way Python's ``str.title`` does.

    Every cased letter that starts the text or follows an uncased character
    is upper-cased and every other cased letter lower-cased, so "o'neil"
    gives "O'Neil" and "1st ave" gives "1St Ave". ``initcap`` alone only
    starts words after spaces, so a mark and a space are inserted after each
    uncased character, ``initcap`` is applied, and the inserted pairs are
    removed again. All steps are code-generated expressions.
    """
    c = F.col(col) if isinstance(col, str) else col
    inserted = _WORD_MARK + " "
    marked = F.regexp_replace(c, f"({_UNCASED})", "$1" + inserted)
    via_marks = F.replace(F.initcap(marked), F.lit(inserted), F.lit(""))
    # Text holding the mark itself is cut into pieces instead (slower, same rule).
    pieces = F.split(c, _AFTER_UNCASED)
    piecewise = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return (
        F.when(c.rlike("^[A-Za-z ]*$"), F.initcap(c))
        .when(c.contains(_WORD_MARK), piecewise)
        .otherwise(via_marks)
    )


def snake_case(name: str) -> str:
    """Map a header such as ``Dispatch Date / Time`` to ``dispatch_date_time``."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")
