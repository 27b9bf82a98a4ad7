"""Cleaning of raw incident records.

The raw records are text exactly as exported. Cleaning turns missing-value
tokens into nulls, parses the three times and the coordinates, nulls (0, 0)
coordinate pairs, fills a missing city and state, keeps the first record of
each incident id in file order, normalises the city and flags records whose
end precedes their start.

The whole job is one Spark plan with a single exchange: the keep-first step
hashes records by incident id. Only missing-token nulling and the id cast run
before that exchange; parsing and city normalisation run after it, on kept
records only and at shuffle parallelism. Keep-first is a ``row_number() = 1``
window, which Spark plans as a map-side group limit before the exchange, so
even a hot key (all null ids form one key) sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.numbers import to_number
from blotter.functions.text import NA_TOKENS, null_tokens, strip_unicode, title_case
from blotter.functions.timestamps import format_timestamp, parse_clean_timestamp, parse_raw_timestamp

FILE_ORDER = ("source_file", "source_line")
ID = "incident_id"
TIME_COLUMNS = ("dispatch_date_time", "start_date_time", "end_date_time")
COORDINATES = ("latitude", "longitude")
DEFAULTS = {"city": "UNKNOWN", "state": "MD"}

# The text columns of a raw incident record, in export order.
RECORD_COLUMNS = (
    "incident_id",
    "offence_code",
    "cr_number",
    "dispatch_date_time",
    "start_date_time",
    "end_date_time",
    "crime_name1",
    "crime_name2",
    "crime_name3",
    "police_district_name",
    "block_address",
    "city",
    "state",
    "zip_code",
    "latitude",
    "longitude",
    "victims",
    "agency",
    "place",
    "beat",
    "notes",
)
# Columns of an export record; later deliveries carry only these.
EXPORT_COLUMNS = RECORD_COLUMNS[: RECORD_COLUMNS.index("victims") + 1]

# The clean incident schema.
CLEAN_TYPES = {
    "incident_id": "bigint",
    "dispatch_date_time": "timestamp_ntz",
    "start_date_time": "timestamp_ntz",
    "end_date_time": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
}
CLEAN_COLUMNS = RECORD_COLUMNS + ("date_valid",)


def null_missing_tokens(
    df: DataFrame, tokens: Sequence[str] = NA_TOKENS, exclude: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Null every text value equal to a missing-value token, in all string columns."""
    skip = set(exclude)
    return df.select(
        *[
            null_tokens(F.col(f.name), tuple(tokens)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in skip
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cast_id(df: DataFrame, column: str = ID, type_name: str = "bigint") -> DataFrame:
    """Cast the id text to ``type_name``; a malformed id raises (ANSI cast).

    A malformed id must not silently become null, or it would merge with the
    null-id key and be dropped by keep-first.
    """
    return df.withColumn(column, F.col(column).cast(type_name))


def parse_times(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse raw time text to ``timestamp_ntz``; unparseable values become null."""
    return df.withColumns({c: parse_raw_timestamp(c) for c in columns})


def format_times(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Render times as ``yyyy-MM-dd HH:mm:ss`` text."""
    return df.withColumns({c: format_timestamp(c) for c in columns})


def reparse_times(df: DataFrame, columns: Sequence[str] = ("start_date_time", "end_date_time")) -> DataFrame:
    """Read formatted time text back as ``timestamp_ntz``."""
    return df.withColumns({c: parse_clean_timestamp(c) for c in columns})


def parse_coordinates(df: DataFrame, columns: Sequence[str] = COORDINATES) -> DataFrame:
    """Parse coordinate text as doubles; anything but a plain decimal is null."""
    return df.withColumns({c: to_number(c) for c in columns})


def null_zero_pair(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Null both coordinates when both are zero (-0.0 counts as zero).

    Both columns are replaced in one projection, so each record decides from
    its own original pair.
    """
    both_zero = (F.col(lat) == 0) & (F.col(lon) == 0)
    return df.withColumns(
        {
            lat: F.when(both_zero, F.lit(None).cast("double")).otherwise(F.col(lat)),
            lon: F.when(both_zero, F.lit(None).cast("double")).otherwise(F.col(lon)),
        }
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Fill missing values; present values, even white space only, stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def normalise_city(col: Column | str = "city") -> Column:
    """Strip Unicode white space from both ends, then title-case."""
    return title_case(strip_unicode(col))


def flag_ordered(start: Column | str, end: Column | str) -> Column:
    """True when end >= start; false when reversed or either is missing."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.coalesce(e >= s, F.lit(False))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for each key, the whole first row in ``order``; null keys form one key.

    ``order`` must be a total order within each key for a deterministic result.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(window)).where("_keep_rank = 1").drop("_keep_rank")


def prepare_records(df: DataFrame) -> DataFrame:
    """Row-level cleaning that does not depend on other rows, before keep-first.

    Nulls missing tokens, casts the id and parses times and coordinates. The
    results are narrow typed values, so a following exchange moves less data.
    """
    df = null_missing_tokens(df)
    df = cast_id(df)
    df = parse_times(df)
    df = parse_coordinates(df)
    return null_zero_pair(df)


def finish_records(df: DataFrame) -> DataFrame:
    """Row-level cleaning after keep-first: defaults, city, validity flag."""
    df = fill_defaults(df)
    return df.withColumns(
        {
            "city": normalise_city("city"),
            "date_valid": flag_ordered("start_date_time", "end_date_time"),
        }
    )


def clean_incidents(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Clean raw incident records into one row per incident id.

    ``raw`` holds the record text columns plus the columns of ``order``,
    which give file order (for exports: source file, then line). Columns of
    :data:`RECORD_COLUMNS` missing from ``raw`` are added as nulls.
    """
    for name in RECORD_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    raw = raw.select(*order, *RECORD_COLUMNS)
    kept = keep_first(cast_id(null_missing_tokens(raw)), [ID], list(order))
    parsed = null_zero_pair(parse_coordinates(parse_times(kept)))
    return finish_records(parsed).select(*CLEAN_COLUMNS)


def clean_record_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean each record on its own, without keep-first; ``keep`` columns are carried along."""
    for name in RECORD_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    df = raw.select(*keep, *RECORD_COLUMNS)
    return finish_records(prepare_records(df)).select(*keep, *CLEAN_COLUMNS)
