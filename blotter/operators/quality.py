"""Data-quality reports over raw and clean incident records.

These document what cleaning does: which values each rule changes, which
records are repeats or corrections, which raw spellings map to which clean
city, and which records fail validation. All of them are aggregations or
joins that Spark partitions by their keys; none gathers a key's records in
one place (repeats are compared by joining each record to the kept record of
its id, which adaptive execution splits when one id is very frequent).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from blotter.functions.numbers import is_number, to_number
from blotter.functions.text import NA_TOKENS
from blotter.functions.timestamps import parse_raw_timestamp
from blotter.operators import cleaning
from blotter.operators.statistics import attach_total

ORDER = list(cleaning.FILE_ORDER)
# The record columns compared between a kept record and its later copies.
COMPARED_COLUMNS = cleaning.RECORD_COLUMNS[1:]


AUDIT_RULES = (
    "na_token",
    "bad_timestamp",
    "bad_coordinate",
    "zero_pair",
    "city_default",
    "state_default",
    "duplicate_removed",
    "city_changed",
    "date_invalid",
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per cleaning rule, how many raw values or records it changed.

    Record-level rules are counted over all raw records in one aggregation;
    the kept-record rules in a second one over the keep-first result. Both
    give one row; they are joined and unpivoted into one row per rule, all
    in a single plan.
    """
    text_cols = [c for c in cleaning.RECORD_COLUMNS if c in raw.columns]
    zero = F.lit(0).cast("bigint")
    token_hits = sum((F.coalesce(F.col(c).isin(*NA_TOKENS), F.lit(False)).cast("bigint") for c in text_cols), zero)
    tok = raw.select(
        *[
            F.when(F.col(c).isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            for c in text_cols
        ],
        token_hits.alias("_token_hits"),
    )

    def bad_count(col: str, parsed: Column) -> Column:
        return (F.col(col).isNotNull() & parsed.isNull()).cast("bigint")

    bad_ts = sum((bad_count(c, parse_raw_timestamp(c)) for c in cleaning.TIME_COLUMNS), zero)
    bad_xy = sum((bad_count(c, to_number(c)) for c in cleaning.COORDINATES), zero)
    zero_pair = (to_number("latitude") == 0) & (to_number("longitude") == 0)
    record_rules = tok.agg(
        F.sum("_token_hits").alias("na_token"),
        F.sum(bad_ts).alias("bad_timestamp"),
        F.sum(bad_xy).alias("bad_coordinate"),
        F.count_if(zero_pair).alias("zero_pair"),
        F.count_if(F.col("city").isNull()).alias("city_default"),
        F.count_if(F.col("state").isNull()).alias("state_default"),
        F.count(F.lit(1)).alias("_records"),
    )
    kept = cleaning.keep_first(cleaning.prepare_records(raw), [cleaning.ID], ORDER)
    filled = F.coalesce(F.col("city"), F.lit(cleaning.DEFAULTS["city"]))
    valid = cleaning.flag_ordered("start_date_time", "end_date_time")
    kept_rules = kept.agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(filled != cleaning.normalise_city(filled)).alias("city_changed"),
        F.count_if(~valid).alias("date_invalid"),
    )
    both = attach_total(record_rules, kept_rules).withColumn("duplicate_removed", F.col("_records") - F.col("_kept"))
    counts = both.select(*[F.col(rule).cast("bigint").alias(rule) for rule in AUDIT_RULES])
    return counts.unpivot([], list(AUDIT_RULES), "rule", "affected")


# Validation checks of raw records, in reporting order.
QUARANTINE_CHECKS = ("missing_id", "bad_start", "bad_coordinates", "unknown_offence")


def validate_records(tokenised: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the failed checks, in check order (empty if valid)."""
    codes = offence_codes.select(F.col("offence_code").alias("_known_code")).distinct()
    joined = tokenised.join(codes, F.col("offence_code") == F.col("_known_code"), "left")
    bad_coord = (F.col("latitude").isNotNull() & ~is_number("latitude")) | (
        F.col("longitude").isNotNull() & ~is_number("longitude")
    )
    checks = {
        "missing_id": F.col("incident_id").isNull(),
        "bad_start": parse_raw_timestamp("start_date_time").isNull(),
        "bad_coordinates": F.coalesce(bad_coord, F.lit(False)),
        "unknown_offence": F.col("offence_code").isNotNull() & F.col("_known_code").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in QUARANTINE_CHECKS]))
    return joined.withColumn("reasons", reasons).drop("_known_code")


def quarantined(validated: DataFrame) -> DataFrame:
    """Records failing at least one check, with their reasons."""
    return validated.where(F.size("reasons") > 0).select(*ORDER, "incident_id", "reasons")


def duplicate_incident_report(tokenised: DataFrame) -> DataFrame:
    """Incident ids with more than one raw record: copies, distinct versions and the kept record."""
    typed = cleaning.cast_id(tokenised)
    content = F.struct(*[F.col(c) for c in cleaning.RECORD_COLUMNS if c != cleaning.ID])
    per_id = typed.groupBy(cleaning.ID).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(content).alias("distinct_versions"),
        F.min(F.struct(*ORDER)).alias("_first"),
    )
    return per_id.where(F.col("records") > 1).select(
        cleaning.ID,
        "records",
        "distinct_versions",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.source_line").alias("first_line"),
    )


def correction_field_diffs(tokenised: DataFrame) -> DataFrame:
    """Per re-sent incident id and column, how many later records differ from the kept one."""
    typed = cleaning.cast_id(tokenised).where(F.col(cleaning.ID).isNotNull())
    kept = cleaning.keep_first(typed, [cleaning.ID], ORDER).select(
        F.col(cleaning.ID).alias("_kid"),
        F.struct(*ORDER).alias("_kpos"),
        *[F.col(c).alias(f"_k_{c}") for c in COMPARED_COLUMNS],
    )
    later = typed.join(kept, F.col(cleaning.ID) == F.col("_kid"), "inner").where(
        F.struct(*ORDER) != F.col("_kpos")
    )
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (~F.col(c).eqNullSafe(F.col(f"_k_{c}"))).alias("differs"),
                F.col(f"_k_{c}").alias("kept_value"),
            )
            for c in COMPARED_COLUMNS
        ]
    )
    exploded = later.select(cleaning.ID, F.explode(diffs).alias("d")).where("d.differs")
    return exploded.groupBy(cleaning.ID, F.col("d.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("differing_records"), F.first("d.kept_value").alias("kept_value")
    )


def city_spelling_variants(tokenised: DataFrame) -> DataFrame:
    """Each raw city spelling with its clean city and the number of raw records using it."""
    spellings = tokenised.groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("records"))
    filled = F.coalesce(F.col("raw_city"), F.lit(cleaning.DEFAULTS["city"]))
    return spellings.select("raw_city", cleaning.normalise_city(filled).alias("clean_city"), "records")


def coordinate_quality(lat: Column, lon: Column) -> Column:
    """The first applicable coordinate quality label of a raw (latitude, longitude) pair."""
    plat, plon = to_number(lat), to_number(lon)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(~is_number(lat) | ~is_number(lon), F.lit("unparseable"))
        .when((plat == 0) & (plon == 0), F.lit("zero_pair"))
        .when((F.abs(plat) > 90) | (F.abs(plon) > 180), F.lit("out_of_range"))
        .otherwise(F.lit("usable"))
    )


def coordinate_quality_by_district(tokenised: DataFrame) -> DataFrame:
    """Kept records per (police district, coordinate quality)."""
    kept = cleaning.keep_first(cleaning.cast_id(tokenised), [cleaning.ID], ORDER)
    return kept.groupBy(
        "police_district_name", coordinate_quality(F.col("latitude"), F.col("longitude")).alias("quality")
    ).agg(F.count(F.lit(1)).alias("records"))


def file_load_summary(tokenised: DataFrame) -> DataFrame:
    """Per export file: records read, kept, dropped as repeats, lacking an id, and the line span."""
    typed = cleaning.cast_id(tokenised)
    per_file = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(cleaning.ID).isNull()).alias("missing_id"),
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
    )
    kept = (
        cleaning.keep_first(typed.select(cleaning.ID, *ORDER), [cleaning.ID], ORDER)
        .groupBy(F.col("source_file").alias("_file"))
        .agg(F.count(F.lit(1)).alias("_kept"))
    )
    joined = per_file.join(kept, F.col("source_file") == F.col("_file"), "left")
    kept_n = F.coalesce(F.col("_kept"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        "records",
        kept_n.alias("kept"),
        (F.col("records") - kept_n).alias("dropped"),
        "missing_id",
        "first_line",
        "last_line",
    )


def data_profile(table: DataFrame, meanings: DataFrame) -> DataFrame:
    """Per column of ``table``: position, type, meaning, null and exact distinct counts, rows.

    Each column is read and grouped by itself, so no row is copied per column
    and a task holds only values of one; ``meanings`` holds (column_name,
    meaning) rows.
    """

    def profile(position: int, field: StructField) -> DataFrame:
        values = table.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        )

    per_column = reduce(DataFrame.unionByName, [profile(i, f) for i, f in enumerate(table.schema.fields, start=1)])
    notes = meanings.groupBy(F.col("column_name").alias("_name")).agg(F.min("meaning").alias("meaning"))
    return per_column.join(notes, F.col("column_name") == F.col("_name"), "left").select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "meaning",
        F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


def restore_missing_ids(tokenised: DataFrame) -> DataFrame:
    """For each record without an id, the incident whose records say the same in every other column.

    ``matching_ids`` counts the incidents with such a record; ``restored_id`` is
    the incident if there is exactly one. Missing values equal each other.
    Contents are compared by their SHA-256 digest, so that the many records
    with an id need not be moved in full.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*COMPARED_COLUMNS)), 256)).alias("digest")
    records = cleaning.cast_id(tokenised).select(*ORDER, cleaning.ID, digest)
    missing = records.where(F.col(cleaning.ID).isNull()).select(*ORDER, "digest")
    matches = (
        records.where(F.col(cleaning.ID).isNotNull())
        .join(missing.select("digest").distinct(), "digest", "left_semi")
        .select("digest", cleaning.ID)
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("matching"), F.min(cleaning.ID).alias("id"))
    )
    return missing.join(matches, "digest", "left").select(
        *ORDER,
        F.coalesce("matching", F.lit(0)).cast("bigint").alias("matching_ids"),
        F.when(F.col("matching") == 1, F.col("id")).alias("restored_id"),
    )
