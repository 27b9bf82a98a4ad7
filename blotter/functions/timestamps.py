"""Zone-free timestamp parsing and formatting.

Raw incident times use the layout ``MM/dd/yyyy hh:mm:ss a``. Parsing builds the
value from its parts with ``try_make_timestamp_ntz``: no session time zone or
daylight-saving rule can shift it, and impossible dates such as 30 February
become null instead of raising. Text forms are cut from the cast to string and
differences are counted from dates and clock parts: ``date_format`` and
``timestamp_diff`` would go through the session zone and shift times that its
daylight saving skips.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_LAYOUT = "MM/dd/yyyy hh:mm:ss a"
CLEAN_LAYOUT = "yyyy-MM-dd HH:mm:ss"

# The parts that a layout may have, each with the text it matches.
LAYOUT_PARTS = {
    "yyyy": r"\d{4}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
    "HH": r"(?:[01]\d|2[0-3])",
    "hh": r"(?:0[1-9]|1[0-2])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "a": "(?:AM|PM)",
}


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str, layout: str) -> Column:
    """Parse text in ``layout`` to ``timestamp_ntz``; text in any other form is null.

    A layout consists of LAYOUT_PARTS, each at most once, and separators that
    aren't letters. It needs a date and a time of day: ``HH``, or ``hh`` with
    ``a``, where 12 AM is hour 0 and 12 PM hour 12. Seconds and minutes may be
    left out. ``M`` and ``d`` are one or two digits; without them every part
    has a fixed place, and is cut from there rather than searched again.
    """
    c = _col(col)
    pattern, places, position = "", {}, 1
    for part in re.findall("[A-Za-z]+|[^A-Za-z]", layout):
        if part.isalpha():
            if part not in LAYOUT_PARTS or part in places:
                raise ValueError(f"time layout {layout!r} has an unknown or repeated part {part!r}")
            places[part] = (position, 2 if part == "a" else len(part))
            pattern += f"({LAYOUT_PARTS[part]})"
        else:
            pattern += re.escape(part)
        position += places[part][1] if part.isalpha() else 1
    month, day = ("M" if "M" in places else "MM"), ("d" if "d" in places else "dd")
    if not {"yyyy", month, day} <= places.keys() or not ("HH" in places or {"hh", "a"} <= places.keys()):
        raise ValueError(f"time layout {layout!r} needs a year, month and day, and either HH or hh with a")
    pattern = rf"^{pattern}\z"
    fixed = not {"M", "d"} & places.keys()

    def text(part: str) -> Column:
        if fixed:
            return F.substring(c, *places[part])
        return F.regexp_extract(c, pattern, list(places).index(part) + 1)

    def number(part: str) -> Column:
        return text(part).cast("int") if part in places else F.lit(0)

    if "HH" in places:
        hour = number("HH")
    else:
        hour = number("hh") % 12 + F.when(text("a") == "PM", 12).otherwise(0)
    value = F.try_make_timestamp_ntz(number("yyyy"), number(month), number(day), hour, number("mm"), number("ss"))
    return F.when(c.rlike(pattern), value)


def parse_first_layout(col: Column | str, layouts: Sequence[str]) -> Column:
    """Parse text by the first of ``layouts`` in which it is a real date and time."""
    return F.coalesce(*[parse_timestamp(col, layout) for layout in layouts])


def parse_raw_timestamp(col: Column | str, layout: str = RAW_LAYOUT) -> Column:
    """Parse an export's times, by default in the layout ``MM/dd/yyyy hh:mm:ss a``."""
    return parse_timestamp(col, layout)


def format_timestamp(col: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``; null stays null."""
    return F.substring(_col(col).cast("string"), 1, 19)


def parse_clean_timestamp(col: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text back as the same wall-clock ``timestamp_ntz``."""
    return parse_timestamp(col, CLEAN_LAYOUT)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole seconds from ``earlier`` to ``later`` on the wall clock."""
    late, early = _col(later), _col(earlier)

    def clock(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return F.datediff(F.to_date(late), F.to_date(early)).cast("bigint") * 86400 + clock(late) - clock(early)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed minutes from ``earlier`` to ``later`` as a double, to the second."""
    return seconds_between(later, earlier) / F.lit(60.0)


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, zone-free."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return seconds_between(col, epoch)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional days from ``earlier`` to ``later``."""
    return seconds_between(later, earlier) / F.lit(86400.0)


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(col)), "month")


def month_label(col: Column | str) -> Column:
    """The month of a timestamp as ``yyyy-MM`` text."""
    return F.substring(_col(col).cast("string"), 1, 7)


def hour_start(col: Column | str) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, built from its parts so no zone applies."""
    c = _col(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
