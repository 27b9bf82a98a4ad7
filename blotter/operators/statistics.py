"""Statistics over clean incidents.

Each function takes the clean incidents (see :mod:`blotter.operators.cleaning`)
and, where needed, small dimension tables, and returns a result DataFrame.
Aggregation happens before any join with a dimension table, so joins see one
row per group instead of one per incident, and Spark's size-checked broadcast
(``spark.sql.autoBroadcastJoinThreshold``) picks the join strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import to_whole_number
from blotter.functions.severity import crime_severity
from blotter.functions.timestamps import epoch_seconds, minutes_between, month_start, seconds_between

SEVERITY = "severity"
SECONDS_PER_DAY = 86400


def with_severity(clean: DataFrame, name_col: str = "crime_name1") -> DataFrame:
    """Add the ``severity`` label of each incident's offence name."""
    return clean.withColumn(SEVERITY, crime_severity(name_col))


def attach_total(rows: DataFrame, total: DataFrame) -> DataFrame:
    """Add the columns of ``total``, a global aggregate, to every row of ``rows``.

    A global aggregate has exactly one row, so it is broadcast and joined
    within the same plan. Spark then shares the input's shuffle between the
    two branches, where fetching the total first would run a separate job
    over the whole input.
    """
    return rows.join(F.broadcast(total), how="inner")


def delay_seconds(clean: DataFrame) -> DataFrame:
    """Incidents with both start and dispatch, with the signed dispatch delay in seconds."""
    return clean.where(F.col("start_date_time").isNotNull() & F.col("dispatch_date_time").isNotNull()).withColumn(
        "delay_seconds", seconds_between("dispatch_date_time", "start_date_time")
    )


def severity_mix_by_city(clean: DataFrame) -> DataFrame:
    """Incidents per (city, severity) with the city's total and the pair's share."""
    return severity_shares(with_severity(clean).groupBy("city", SEVERITY).agg(F.count(F.lit(1)).alias("incidents")))


def severity_shares(pairs: DataFrame) -> DataFrame:
    """The severity mix per city from its counts (city, severity, incidents)."""
    totals = pairs.groupBy(F.col("city").alias("_city")).agg(F.sum("incidents").cast("bigint").alias("city_total"))
    return pairs.join(totals, F.col("city").eqNullSafe(F.col("_city")), "inner").select(
        "city", SEVERITY, "incidents", "city_total", (F.col("incidents") / F.col("city_total")).alias("share")
    )


def monthly_change(clean: DataFrame) -> DataFrame:
    """Incidents per (state, start month) with the previous calendar month's count."""
    return change_from_month_before(
        clean.where(F.col("start_date_time").isNotNull())
        .groupBy("state", month_start("start_date_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def change_from_month_before(counts: DataFrame) -> DataFrame:
    """The monthly change from its counts (state, month, incidents)."""
    prev = counts.select(
        F.col("state").alias("prev_state"),
        F.add_months("month", 1).alias("next_month"),
        F.col("incidents").alias("prev_incidents"),
    )
    joined = counts.join(
        prev,
        F.col("state").eqNullSafe(F.col("prev_state")) & (F.col("month") == F.col("next_month")),
        "left",
    )
    return joined.select(
        "state",
        "month",
        "incidents",
        "prev_incidents",
        (F.col("incidents") - F.col("prev_incidents")).alias("change"),
    )


def slow_dispatch_cities(clean: DataFrame) -> DataFrame:
    """(state, city) groups whose mean dispatch delay exceeds their state's mean.

    Delays are whole seconds, so sums are exact integers and the comparison of
    means is made exactly by cross-multiplying in decimal arithmetic.
    """
    return slower_than_state(
        delay_seconds(clean)
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("delay_seconds").alias("delay_sum"))
    )


def slower_than_state(cities: DataFrame) -> DataFrame:
    """The slow-dispatch cities from their sums (state, city, incidents, delay_sum)."""
    w = Window.partitionBy("state")
    with_state = cities.withColumns(
        {"state_sum": F.sum("delay_sum").over(w), "state_n": F.sum("incidents").over(w)}
    )
    big = "decimal(38,0)"
    slower = F.col("delay_sum").cast(big) * F.col("state_n").cast(big) > F.col("state_sum").cast(big) * F.col(
        "incidents"
    ).cast(big)
    return with_state.where(slower).select(
        "state",
        "city",
        "incidents",
        (F.col("delay_sum") / F.col("incidents") / 60.0).alias("mean_delay_minutes"),
        (F.col("state_sum") / F.col("state_n") / 60.0).alias("state_mean_delay_minutes"),
    )


def exact_median_by_group(values: DataFrame, key: str, value: str, bucket_width: int = 3600) -> DataFrame:
    """Exact median of an integer ``value`` per ``key`` without gathering a group's rows.

    Rows are first counted per (key, value), so a group costs one row per
    distinct value. The running count that locates the middle value(s) is a
    distributed prefix sum: values fall into buckets of ``bucket_width``,
    per-bucket totals give each bucket's offset within its key, and the
    running count then runs per (key, bucket). No task holds more than one
    bucket of one key, however large the key is. Result: key, n, median.
    """
    return exact_median_of_counts(values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt")), key, value, "_cnt", bucket_width)


def exact_median_of_counts(
    counts: DataFrame, key: str, value: str, count: str, bucket_width: int = 3600
) -> DataFrame:
    """The exact median per ``key`` from the ``count`` of each (key, value), one row each."""
    counts = counts.select(key, value, F.col(count).alias("_cnt"), F.floor(F.col(value) / bucket_width).alias("_bucket"))
    totals = counts.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_b")).agg(
        F.sum("_cnt").alias("_bcnt")
    )
    before = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns(
        {
            "_before": F.coalesce(F.sum("_bcnt").over(before), F.lit(0)),
            "_n": F.sum("_bcnt").over(Window.partitionBy("_key")),
        }
    )
    # A sort-merge join by hint: packed, the counts look small enough to be broadcast through the driver.
    joined = counts.join(
        offsets.hint("merge"), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b")), "inner"
    )
    within = Window.partitionBy(key, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = joined.withColumn("_cum", F.col("_before") + F.sum("_cnt").over(within))
    lower_k = F.floor((F.col("_n") + 1) / 2)
    upper_k = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_cnt")

    def covers(k):
        return (prev < k) & (k <= F.col("_cum"))

    middle = ranked.where(covers(lower_k) | covers(upper_k))
    # Averaging the covering rows gives (v_lower + v_upper) / 2, or v when one row covers both.
    return middle.groupBy(key).agg(F.first("_n").alias("n"), F.avg(value).alias("median"))


def offence_duration(clean: DataFrame) -> DataFrame:
    """Per offence name, valid incidents, exact median duration and how many last longer."""
    valid = clean.where(F.col("date_valid")).select(
        "crime_name1",
        seconds_between("end_date_time", "start_date_time").alias("duration_seconds"),
    )
    return median_durations(valid.groupBy("crime_name1", "duration_seconds").agg(F.count(F.lit(1)).alias("cnt")))


def median_durations(per_value: DataFrame) -> DataFrame:
    """The offence durations from their counts (crime_name1, duration_seconds, cnt)."""
    medians = exact_median_of_counts(per_value, "crime_name1", "duration_seconds", "cnt").withColumnRenamed(
        "crime_name1", "_name"
    )
    joined = per_value.join(medians.hint("merge"), F.col("crime_name1").eqNullSafe(F.col("_name")), "inner")
    return joined.groupBy("crime_name1").agg(
        F.first("n").alias("incidents"),
        (F.first("median") / 60.0).alias("median_minutes"),
        F.coalesce(F.sum(F.when(F.col("duration_seconds") > F.col("median"), F.col("cnt"))), F.lit(0))
        .cast("bigint")
        .alias("longer"),
    )


def grouped_stats(clean: DataFrame) -> DataFrame:
    """Incidents, victims and located incidents per (police district, severity)."""
    return (
        with_severity(clean)
        .groupBy("police_district_name", SEVERITY)
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum(to_whole_number("victims")).alias("victims"),
            F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_coordinates"),
        )
    )


def table_join(clean: DataFrame, offence_codes: DataFrame, districts: DataFrame) -> DataFrame:
    """Each clean incident with its catalog and police district details."""
    codes = offence_codes.select("offence_code", "nibrs_code", "crime_against")
    dists = districts.select(F.upper("district_name").alias("_district_key"), "district_number")
    return (
        clean.select("incident_id", "offence_code", "police_district_name")
        .join(codes, "offence_code", "left")
        .join(dists, F.col("police_district_name") == F.col("_district_key"), "left")
        .select("incident_id", "offence_code", "nibrs_code", "crime_against", "district_number")
    )


BUSY_SEVERE_CITIES_SQL = """
SELECT c.city,
       sum(c.incidents) AS incidents,
       (SELECT sum(incidents) / count(DISTINCT city) FROM {cities}) AS mean_city_incidents
FROM {cities} c
WHERE c.city IN (SELECT city FROM {cities} WHERE is_severe AND incidents > 0)
GROUP BY c.city
HAVING sum(c.incidents) > (SELECT sum(incidents) / count(DISTINCT city) FROM {cities})
"""


def busy_severe_cities(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Cities with a SEVERE incident and more incidents than the mean per city (SQL subqueries).

    The subqueries run on counts per city and severity. All need the same
    columns of the incidents, so Spark cleans once and reuses that shuffle.
    """
    is_severe = (F.col(SEVERITY) == "SEVERE").alias("is_severe")
    cities = with_severity(clean).groupBy("city", is_severe).agg(F.count("*").alias("incidents"))
    return spark.sql(BUSY_SEVERE_CITIES_SQL, cities=cities)


def builtin_functions(clean: DataFrame) -> DataFrame:
    """Calendar, spatial and duration fields of each incident."""
    start = F.col("start_date_time")
    first_of_month = month_start(start)
    return clean.select(
        "incident_id",
        first_of_month.alias("start_month"),
        F.add_months(first_of_month, 1).alias("next_month"),
        F.hour(start).alias("start_hour"),
        (F.weekday(start) + 1).alias("start_weekday"),
        F.floor(F.col("latitude") * 100).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * 100).cast("bigint").alias("lon_cell"),
        F.round(minutes_between("end_date_time", "start_date_time"), 2).alias("duration_minutes"),
        crime_severity("crime_name1").alias(SEVERITY),
    )


def offence_code_enrichment(clean: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Incidents per offence code with catalog details; unknown codes show as not in the catalog."""
    counts = clean.groupBy("offence_code").agg(F.count(F.lit(1)).alias("incidents"))
    codes = offence_codes.select(
        F.col("offence_code").alias("_code"), "offence_name", "nibrs_code", "crime_against"
    )
    return counts.join(codes, counts["offence_code"] == codes["_code"], "left").select(
        "offence_code",
        "incidents",
        F.col("_code").isNotNull().alias("in_catalog"),
        "offence_name",
        "nibrs_code",
        "crime_against",
    )


def severity_by_district_month(clean: DataFrame) -> DataFrame:
    """Monthly incidents per (district, severity) with the district's monthly total."""
    counts = (
        with_severity(clean)
        .where(F.col("start_date_time").isNotNull())
        .groupBy("police_district_name", month_start("start_date_time").alias("month"), SEVERITY)
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("police_district_name", "month")
    return counts.withColumn("district_month_total", F.sum("incidents").over(w).cast("bigint"))


def hourly_weekday_profile(clean: DataFrame) -> DataFrame:
    """Incidents per (severity, weekday, hour) of start with the share of the severity."""
    start = F.col("start_date_time")
    counts = (
        with_severity(clean)
        .where(start.isNotNull())
        .groupBy(SEVERITY, (F.weekday(start) + 1).alias("weekday"), F.hour(start).alias("hour"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy(SEVERITY)
    return counts.withColumn("share", F.col("incidents") / F.sum("incidents").over(w))


def top_blocks_per_district(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest block addresses of each police district."""
    counts = (
        clean.where(F.col("block_address").isNotNull())
        .groupBy("police_district_name", "block_address")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("police_district_name").orderBy(F.desc("incidents"), F.asc("block_address"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("police_district_name", "rank", "block_address", "incidents")
    )


def rolling_28day_district_counts(clean: DataFrame, days: int = 28) -> DataFrame:
    """Per district and day, that day's incidents and those of the ``days`` days ending it."""
    daily = (
        clean.where(F.col("start_date_time").isNotNull())
        .groupBy("police_district_name", F.to_date("start_date_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    day_number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("police_district_name").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_28d", F.sum("incidents").over(w).cast("bigint"))


def repeat_location_bursts(clean: DataFrame, span_days: int = 7, threshold: int = 3) -> DataFrame:
    """Places (city, block) with ``threshold`` or more incidents within ``span_days``.

    The look-back window of an incident never reaches further than the
    previous ``span_days`` bucket of time, so each place is split into time
    buckets and every incident is also copied into the following bucket as
    look-back context. Windows then run per (place, bucket): a busy place is
    spread over many tasks instead of one.
    """
    span = span_days * SECONDS_PER_DAY
    events = (
        clean.where(F.col("block_address").isNotNull() & F.col("start_date_time").isNotNull())
        .select("city", "block_address", "start_date_time")
        .withColumn("t", epoch_seconds("start_date_time"))
    )
    # Per-(place, start) counts: equal starts are one row with a weight.
    events = events.groupBy("city", "block_address", "start_date_time", "t").agg(F.count(F.lit(1)).alias("cnt"))
    bucket = F.floor(F.col("t") / span)
    spread = events.withColumn("bucket", F.explode(F.array(bucket, bucket + 1))).withColumn(
        "own", F.col("bucket") == F.floor(F.col("t") / span)
    )
    w = Window.partitionBy("city", "block_address", "bucket").orderBy("t").rangeBetween(-span, 0)
    counted = spread.withColumn("window_count", F.sum("cnt").over(w)).where("own")
    return (
        counted.groupBy("city", "block_address")
        .agg(
            F.max("window_count").cast("bigint").alias("max_window_count"),
            F.min(F.when(F.col("window_count") >= threshold, F.col("start_date_time"))).alias("first_burst_start"),
        )
        .where(F.col("max_window_count") >= threshold)
    )


def severity_year_over_year(clean: DataFrame) -> DataFrame:
    """Yearly incidents per severity with the relative change from the year before."""
    counts = (
        with_severity(clean)
        .where(F.col("start_date_time").isNotNull())
        .groupBy(F.year("start_date_time").alias("year"), SEVERITY)
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    prev = counts.select(
        (F.col("year") + 1).alias("_year"), F.col(SEVERITY).alias("_severity"), F.col("incidents").alias("_prev")
    )
    joined = counts.join(
        prev, (F.col("year") == F.col("_year")) & (F.col(SEVERITY) == F.col("_severity")), "left"
    )
    prev_count = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return joined.select(
        "year",
        SEVERITY,
        "incidents",
        prev_count.alias("prev_year_incidents"),
        F.when(prev_count != 0, (F.col("incidents") - prev_count) / prev_count).alias("pct_change"),
    )


# Dispatch delay buckets in minutes: (label, lower bound inclusive); each
# bucket ends where the next begins, and 'negative' covers delays below zero.
DELAY_BUCKETS = (
    ("0-10", 0),
    ("10-30", 10),
    ("30-60", 30),
    ("60-240", 60),
    ("240-1440", 240),
    ("1440+", 1440),
)


def delay_bucket(minutes_col) -> F.Column:
    """The label of the delay bucket holding a delay in minutes."""
    expr = F.when(minutes_col < 0, F.lit("negative"))
    for label, lower in reversed(DELAY_BUCKETS):
        expr = expr.when(minutes_col >= lower, F.lit(label))
    return expr


def dispatch_delay_histogram(clean: DataFrame) -> DataFrame:
    """Incidents per (severity, dispatch delay bucket)."""
    delays = with_severity(delay_seconds(clean))
    return delays.groupBy(SEVERITY, delay_bucket(F.col("delay_seconds") / 60.0).alias("bucket")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def _district_keys(districts: DataFrame) -> DataFrame:
    return districts.withColumn("_district_key", F.upper("district_name"))


def district_city_consistency(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Incidents whose clean city is not served by their recorded police district."""
    pairs = clean.groupBy("police_district_name", "city").agg(F.count(F.lit(1)).alias("incidents"))
    joined = pairs.join(_district_keys(districts), F.col("police_district_name") == F.col("_district_key"), "inner")
    served = F.coalesce(F.array_contains("cities", F.col("city")), F.lit(False))
    return joined.where(~served).select("police_district_name", "city", "district_number", "incidents")


def retired_code_usage(clean: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Incidents filed under an offence code not in force on their start date."""
    codes = offence_codes.select("offence_code", "effective_from", "retired_on")
    day = F.to_date("start_date_time")
    out_of_force = (day < F.col("effective_from")) | (F.col("retired_on").isNotNull() & (day >= F.col("retired_on")))
    return (
        clean.where(F.col("start_date_time").isNotNull())
        .select("incident_id", "offence_code", "start_date_time")
        .join(codes, "offence_code", "inner")
        .where(out_of_force)
        .select("incident_id", "offence_code", "start_date_time", "effective_from", "retired_on")
    )


def district_workload_per_officer(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Yearly incidents per officer of each police district."""
    yearly = (
        with_severity(clean)
        .where(F.col("start_date_time").isNotNull())
        .groupBy("police_district_name", F.year("start_date_time").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col(SEVERITY) == "SEVERE").alias("severe"),
        )
    )
    joined = yearly.join(_district_keys(districts), F.col("police_district_name") == F.col("_district_key"), "inner")
    return joined.groupBy("district_number", "year", "district_name", "officers").agg(
        F.sum("incidents").cast("bigint").alias("incidents"), F.sum("severe").cast("bigint").alias("severe")
    ).select(
        "district_number",
        "year",
        "district_name",
        "incidents",
        "severe",
        "officers",
        (F.col("incidents") / F.col("officers")).alias("incidents_per_officer"),
    )


def validity_by_agency(clean: DataFrame) -> DataFrame:
    """Data-quality counts and the invalid-date share per reporting agency."""
    return (
        clean.groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(~F.col("date_valid")).alias("invalid_dates"),
            F.count_if(F.col("start_date_time").isNull()).alias("missing_start"),
            F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_coordinates"),
        )
        .withColumn("invalid_share", F.col("invalid_dates") / F.col("incidents"))
    )


def daily_counts_calendar(clean: DataFrame) -> DataFrame:
    """Incidents and SEVERE incidents for every day from the first to the last start date.

    Each day with incidents also yields the empty days up to the next one, so
    the incidents are read once and no calendar is joined. The window that
    finds the next day runs over the daily counts: one row per calendar day,
    however many incidents there are.
    """
    daily = (
        with_severity(clean)
        .where(F.col("start_date_time").isNotNull())
        .groupBy(F.to_date("start_date_time").alias("first"))
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col(SEVERITY) == "SEVERE").alias("severe"))
    )
    following = F.lead("first").over(Window.orderBy("first"))
    last = F.coalesce(F.date_sub(following, 1), F.col("first"))
    days = daily.withColumn("last", last).select("*", F.explode(F.sequence("first", "last")).alias("day"))
    counted = F.col("day") == F.col("first")
    return days.select(
        "day",
        F.when(counted, F.col("incidents")).otherwise(0).alias("incidents"),
        F.when(counted, F.col("severe")).otherwise(0).alias("severe"),
    )


def district_response_ranking(clean: DataFrame) -> DataFrame:
    """Police districts ranked by mean dispatch delay, with the share dispatched within ten minutes."""
    delays = delay_seconds(clean).where(F.col("delay_seconds") >= 0)
    stats = delays.groupBy("police_district_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("delay_seconds").alias("_delay_sum"),
        F.count_if(F.col("delay_seconds") <= 600).alias("_within"),
    )
    stats = stats.select(
        "police_district_name",
        "incidents",
        (F.col("_delay_sum") / F.col("incidents") / 60.0).alias("mean_delay_minutes"),
        (F.col("_within") / F.col("incidents")).alias("within_10_min"),
        F.col("_delay_sum"),
    )
    # Rank on the exact mean (integer seconds over count) so equal means tie.
    exact_mean = F.col("_delay_sum").cast("decimal(18,0)") / F.col("incidents").cast("decimal(18,0)")
    w = Window.orderBy(exact_mean)
    return stats.withColumn("rank", F.dense_rank().over(w)).drop("_delay_sum")


def unknown_offence_names(clean: DataFrame) -> DataFrame:
    """Offence names the severity tiers leave UNKNOWN, with counts and share of all incidents."""
    counts = clean.groupBy("crime_name1").agg(F.count(F.lit(1)).alias("incidents"))
    total = counts.agg(F.sum("incidents").alias("_total"))
    names = with_severity(counts.where(F.col("crime_name1").isNotNull())).where(F.col(SEVERITY) == "UNKNOWN")
    return attach_total(names, total).select(
        "crime_name1", "incidents", (F.col("incidents") / F.col("_total")).alias("share")
    )


def crime_against_share_by_district(clean: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Share of each crime-against category per police district, through the offence catalog."""
    counts = clean.groupBy("police_district_name", "offence_code").agg(F.count(F.lit(1)).alias("n"))
    codes = offence_codes.select("offence_code", "crime_against")
    per_cat = (
        counts.join(codes, "offence_code", "inner")
        .groupBy("police_district_name", "crime_against")
        .agg(F.sum("n").cast("bigint").alias("incidents"))
    )
    w = Window.partitionBy("police_district_name")
    return per_cat.withColumn("district_total", F.sum("incidents").over(w).cast("bigint")).withColumn(
        "share", F.col("incidents") / F.col("district_total")
    )


def victims_by_category_year(clean: DataFrame) -> DataFrame:
    """Victim totals per crime-against category (crime_name2) and start year."""
    victims = to_whole_number("victims")
    return (
        clean.where(F.col("start_date_time").isNotNull())
        .withColumn("_victims", victims)
        .groupBy("crime_name2", F.year("start_date_time").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count("_victims").alias("with_victims"),
            F.sum("_victims").alias("victims_total"),
            F.max("_victims").alias("max_victims"),
        )
    )


def severity_rollup(clean: DataFrame) -> DataFrame:
    """Incidents by district, city and severity with subtotals and a grand total."""
    keys = ["police_district_name", "city", SEVERITY]
    # A rollup copies each row once per level, so it gets counts rather than incidents.
    counts = with_severity(clean).groupBy(*keys).agg(F.count(F.lit(1)).alias("incidents"))
    rolled = counts.rollup(*keys).agg(F.sum("incidents").alias("incidents"), F.grouping_id(*keys).alias("_gid"))
    # grouping_id sets one bit per key left out, so the level is 3 minus the set bits.
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    # Unlike any other aggregation, that of no rows still has a grand total.
    return rolled.select(*keys, level.cast("int").alias("level"), F.coalesce("incidents", F.lit(0)).alias("incidents"))


# ASCII white space, as it separates words in typed offence names.
_ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def offence_name_key(col) -> F.Column:
    """An offence name lower-cased, ends trimmed and inner white-space runs made single spaces."""
    trimmed = F.regexp_replace(col, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{_ASCII_SPACE}+", " "))


def offence_name_variants(clean: DataFrame) -> DataFrame:
    """Offence names typed in several spellings that differ only in case or spacing.

    One row per spelling of a name key with more than one spelling:
    incidents, the number of spellings of the key, the spelling's severity and
    the severity of the key itself, so spellings whose spacing defeats a
    keyword rule stand out.
    """
    spellings = (
        clean.where(F.col("crime_name1").isNotNull())
        .groupBy(offence_name_key(F.col("crime_name1")).alias("name_key"), "crime_name1")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("name_key")
    return (
        spellings.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") > 1)
        .select(
            "name_key",
            "crime_name1",
            "incidents",
            "variants",
            crime_severity("crime_name1").alias(SEVERITY),
            crime_severity("name_key").alias("key_severity"),
        )
    )


def late_report_share(clean: DataFrame, late_after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Per police district and start year, the share of incidents dispatched over a day after their start."""
    delays = delay_seconds(clean)
    return (
        delays.groupBy("police_district_name", F.year("start_date_time").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("delay_seconds") > late_after_seconds).alias("late_reports"),
            (F.max("delay_seconds") / float(SECONDS_PER_DAY)).alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_reports") / F.col("incidents"))
    )


# Separates a place's category from its detail, as in "Street - In vehicle".
PLACE_SEPARATOR = " - "


def place_severity_mix(clean: DataFrame) -> DataFrame:
    """Incidents per place category and severity, with the category's total and the pair's share.

    The category is the text of ``place`` before the first " - " (the whole
    text when there is none; a null place is its own category). Rows are
    first counted per (category, offence name), so the classifier runs once
    per distinct name of a category instead of once per incident.
    """
    category = F.substring_index(F.col("place"), PLACE_SEPARATOR, 1).alias("place_category")
    names = clean.groupBy(category, "crime_name1").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (
        with_severity(names)
        .groupBy("place_category", SEVERITY)
        .agg(F.sum("_n").cast("bigint").alias("incidents"))
    )
    w = Window.partitionBy("place_category")
    return pairs.withColumn("category_total", F.sum("incidents").over(w).cast("bigint")).withColumn(
        "share", F.col("incidents") / F.col("category_total")
    )


def beat_year_over_year(clean: DataFrame) -> DataFrame:
    """Yearly incidents per police beat (null is a beat of its own) with the relative change from the year before."""
    counts = (
        clean.where(F.col("start_date_time").isNotNull())
        .groupBy("beat", F.year("start_date_time").alias("year"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    years = Window.partitionBy("beat").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    before = F.when(follows, F.lag("incidents").over(years)).otherwise(F.lit(0)).cast("bigint")
    return counts.withColumn("prev_year_incidents", before).withColumn(
        "pct_change",
        F.when(
            F.col("prev_year_incidents") != 0,
            (F.col("incidents") - F.col("prev_year_incidents")) / F.col("prev_year_incidents"),
        ),
    )


def victims_by_place_category(clean: DataFrame) -> DataFrame:
    """Incidents, those with victims, and victims per place category and severity.

    Counted per offence name first, so each name is classified once per category.
    """
    names = (
        clean.withColumn("_victims", to_whole_number("victims"))
        .groupBy(F.substring_index(F.col("place"), PLACE_SEPARATOR, 1).alias("place_category"), "crime_name1")
        .agg(
            F.count(F.lit(1)).alias("_incidents"),
            F.count_if(F.col("_victims") >= 1).alias("_with_victims"),
            F.sum("_victims").alias("_total"),
        )
    )
    return (
        with_severity(names)
        .groupBy("place_category", SEVERITY)
        .agg(
            F.sum("_incidents").alias("incidents"),
            F.sum("_with_victims").alias("incidents_with_victims"),
            F.sum("_total").alias("victims_total"),
        )
    )
