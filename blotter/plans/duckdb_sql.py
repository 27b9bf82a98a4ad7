"""Reference SQL for DuckDB, stating independently what the jobs return.

Each constant is one DuckDB query over the input tables registered as views
under their table names. The test suite runs them next to the Spark jobs and
compares the results; they are checks, never part of a Spark plan.
"""

from __future__ import annotations

from blotter.operators.cleaning import RECORD_COLUMNS

# Texts that stand for a missing value.
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
# Unicode white space and U+001C..U+001F, as stripped from city text.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_RAW_TS = r"\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)"
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _ts(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_RAW_TS}') THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_NUMBER}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _title(col: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        f"{col}, '[A-Za-z]+|[^A-Za-z]+'), lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


TOKENISED_REPORTS = (
    "SELECT source_file, source_line, "
    + ", ".join(f"{_na(c)} AS {c}" for c in RECORD_COLUMNS)
    + " FROM incident_reports"
)

_TYPED = f"""
SELECT source_file, source_line,
       CAST(incident_id AS BIGINT) AS incident_id,
       offence_code, cr_number,
       {_ts('dispatch_date_time')} AS dispatch_date_time,
       {_ts('start_date_time')} AS start_date_time,
       {_ts('end_date_time')} AS end_date_time,
       crime_name1, crime_name2, crime_name3, police_district_name, block_address,
       city, state, zip_code,
       {_num('latitude')} AS lat0,
       {_num('longitude')} AS lon0,
       victims, agency, place, beat, notes
FROM tok
"""

CLEAN_INCIDENTS_CTE = f"""
tok AS ({TOKENISED_REPORTS}),
typed AS ({_TYPED}),
kept AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY source_file, source_line) = 1
),
clean AS (
  SELECT incident_id, offence_code, cr_number, dispatch_date_time, start_date_time, end_date_time,
         crime_name1, crime_name2, crime_name3, police_district_name, block_address,
         {_title(_strip("coalesce(city, 'UNKNOWN')"))} AS city,
         coalesce(state, 'MD') AS state,
         zip_code,
         CASE WHEN lat0 = 0 AND lon0 = 0 THEN NULL ELSE lat0 END AS latitude,
         CASE WHEN lat0 = 0 AND lon0 = 0 THEN NULL ELSE lon0 END AS longitude,
         victims, agency, place, beat, notes,
         coalesce(end_date_time >= start_date_time, false) AS date_valid
  FROM kept
)
"""


# Words that decide the severity of an offence name; the first label with a word in it holds.
_SEVERITY_WORDS = {
    "SEVERE": "homicide|murder|manslaughter|rape|sexual assault|robbery|armed robbery|aggravated assault|kidnapping|abduction",
    "MODERATE": "burglary|theft|larceny|auto theft|motor vehicle theft|arson|vandalism|criminal mischief|drug|narcotic|weapon",
    "MINOR": "trespassing|disorderly conduct|loitering|public intoxication|traffic|driving under the influence|dui|misdemeanor",
}


def severity_case(col: str) -> str:
    tests = " ".join(f"WHEN regexp_matches(lower({col}), '{words}') THEN '{label}'" for label, words in _SEVERITY_WORDS.items())
    return f"CASE {tests} ELSE 'UNKNOWN' END"


SEVERITY_CTE = f"sev AS (SELECT *, {severity_case('crime_name1')} AS severity FROM clean)"


def with_clean(body: str, *ctes: str) -> str:
    return "WITH " + ",\n".join((CLEAN_INCIDENTS_CTE,) + ctes) + "\n" + body


CLEAN_INCIDENT_REPORTS = with_clean("SELECT * FROM clean")

NA_TOKENS_SQL = TOKENISED_REPORTS

PARSED_TIMESTAMPS = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, "
    f"{_ts('dispatch_date_time')} AS dispatch_date_time, {_ts('start_date_time')} AS start_date_time, "
    f"{_ts('end_date_time')} AS end_date_time FROM tok"
)

FORMATTED_TIMESTAMPS = (
    f"WITH p AS ({PARSED_TIMESTAMPS}) SELECT source_file, source_line, "
    "strftime(dispatch_date_time, '%Y-%m-%d %H:%M:%S') AS dispatch_date_time, "
    "strftime(start_date_time, '%Y-%m-%d %H:%M:%S') AS start_date_time, "
    "strftime(end_date_time, '%Y-%m-%d %H:%M:%S') AS end_date_time FROM p"
)

REPARSED_TIMESTAMPS = (
    f"WITH p AS ({PARSED_TIMESTAMPS}) SELECT source_file, source_line, start_date_time, end_date_time FROM p"
)

DATE_VALID_FLAGS = (
    f"WITH p AS ({PARSED_TIMESTAMPS}) SELECT source_file, source_line, "
    "coalesce(end_date_time >= start_date_time, false) AS date_valid FROM p"
)

PARSED_COORDINATES = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, "
    f"{_num('latitude')} AS latitude, {_num('longitude')} AS longitude FROM tok"
)

ZERO_PAIRS_NULLED = (
    f"WITH p AS ({PARSED_COORDINATES}) SELECT source_file, source_line, "
    "CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE latitude END AS latitude, "
    "CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE longitude END AS longitude FROM p"
)

FILLED_DEFAULTS = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, "
    "coalesce(city, 'UNKNOWN') AS city, coalesce(state, 'MD') AS state FROM tok"
)

STRIPPED_CITIES = (
    f"WITH f AS ({FILLED_DEFAULTS}) SELECT source_file, source_line, {_strip('city')} AS city FROM f"
)

TITLE_CASED_CITIES = (
    f"WITH s AS ({STRIPPED_CITIES}) SELECT source_file, source_line, {_title('city')} AS city FROM s"
)

FIRST_RECORDS = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT * REPLACE (CAST(incident_id AS BIGINT) AS incident_id) FROM tok "
    "QUALIFY row_number() OVER (PARTITION BY CAST(incident_id AS BIGINT) ORDER BY source_file, source_line) = 1"
)

WATCH_WORD_MATCHES = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, crime_name1, "
    "coalesce(contains(lower(crime_name1), 'robbery') OR contains(lower(crime_name1), 'sexual assault') "
    "OR contains(lower(crime_name1), 'theft'), false) AS matched FROM tok"
)

RECORD_SEVERITIES = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, crime_name1, "
    f"{severity_case('crime_name1')} AS severity FROM tok"
)

RECORD_SEVERITIES_SQL_FUNCTION = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, "
    f"{severity_case('crime_name1')} AS severity FROM tok"
)

_RULE_LABEL = """
(SELECT coalesce(
   (SELECT r.label FROM severity_rules r
    WHERE r.rule_set = 'harm_tiers' AND r.keyword IS NOT NULL AND contains(lower({col}), lower(r.keyword))
    ORDER BY r.tier_rank, r.label LIMIT 1),
   (SELECT min(r.label) FROM severity_rules r WHERE r.rule_set = 'harm_tiers' AND r.keyword IS NULL)))
"""

HARM_TIER_LABELS = (
    f"WITH tok AS ({TOKENISED_REPORTS}) SELECT source_file, source_line, crime_name1, "
    f"{_RULE_LABEL.format(col='tok.crime_name1')} AS label FROM tok"
)

SEVERITY_VS_HARM_TIERS = with_clean(
    "SELECT severity, custom_label, count(*) AS incidents FROM "
    f"(SELECT severity, {_RULE_LABEL.format(col='sev.crime_name1')} AS custom_label FROM sev) "
    "GROUP BY ALL",
    SEVERITY_CTE,
)

SEVERITY_MIX_BY_CITY = with_clean(
    """
SELECT city, severity, count(*) AS incidents,
       sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_total,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM sev GROUP BY city, severity
""",
    SEVERITY_CTE,
)

MONTHLY_CHANGE = with_clean(
    """
SELECT a.state, a.month, a.incidents, b.incidents AS prev_incidents, a.incidents - b.incidents AS change
FROM m a LEFT JOIN m b ON a.state = b.state AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
""",
    """m AS (SELECT state, date_trunc('month', start_date_time)::DATE AS month, count(*) AS incidents
       FROM clean WHERE start_date_time IS NOT NULL GROUP BY ALL)""",
)

SLOW_DISPATCH_CITIES = with_clean(
    """
SELECT state, city, count(*) AS incidents, avg(d) AS mean_delay_minutes, any_value(sm) AS state_mean_delay_minutes
FROM (SELECT state, city, d, avg(d) OVER (PARTITION BY state) AS sm FROM dl)
GROUP BY state, city
HAVING avg(d) > any_value(sm)
""",
    """dl AS (SELECT state, city, date_diff('second', start_date_time, dispatch_date_time) / 60.0 AS d
       FROM clean WHERE start_date_time IS NOT NULL AND dispatch_date_time IS NOT NULL)""",
)

OFFENCE_DURATION = with_clean(
    """
SELECT v.crime_name1, count(*) AS incidents, any_value(m.med) AS median_minutes,
       count(*) FILTER (WHERE v.d > m.med) AS longer
FROM v JOIN (SELECT crime_name1, median(d) AS med FROM v GROUP BY crime_name1) m
  ON v.crime_name1 IS NOT DISTINCT FROM m.crime_name1
GROUP BY v.crime_name1
""",
    """v AS (SELECT crime_name1, date_diff('second', start_date_time, end_date_time) / 60.0 AS d
      FROM clean WHERE date_valid)""",
)

GROUPED_STATS = with_clean(
    r"""
SELECT police_district_name, severity, count(*) AS incidents,
       sum(CASE WHEN regexp_full_match(victims, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(victims) AS BIGINT) END)
         AS victims,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates
FROM sev GROUP BY ALL
""",
    SEVERITY_CTE,
)

INCIDENT_DETAILS = with_clean(
    """
SELECT c.incident_id, c.offence_code, o.nibrs_code, o.crime_against, d.district_number
FROM clean c
LEFT JOIN offence_codes o ON c.offence_code = o.offence_code
LEFT JOIN police_districts d ON upper(d.district_name) = c.police_district_name
"""
)

BUSY_SEVERE_CITIES = with_clean(
    """
SELECT city, count(*) AS incidents,
       (SELECT count(*) / count(DISTINCT city) FROM sev) AS mean_city_incidents
FROM sev
WHERE city IN (SELECT city FROM sev WHERE severity = 'SEVERE')
GROUP BY city
HAVING count(*) > (SELECT count(*) / count(DISTINCT city) FROM sev)
""",
    SEVERITY_CTE,
)

DERIVED_FIELDS = with_clean(
    """
SELECT incident_id,
       date_trunc('month', start_date_time)::DATE AS start_month,
       (date_trunc('month', start_date_time) + INTERVAL 1 MONTH)::DATE AS next_month,
       hour(start_date_time)::INTEGER AS start_hour,
       isodow(start_date_time)::INTEGER AS start_weekday,
       floor(latitude * 100)::BIGINT AS lat_cell,
       floor(longitude * 100)::BIGINT AS lon_cell,
       round(date_diff('second', start_date_time, end_date_time) / 60.0, 2) AS duration_minutes,
       severity
FROM sev
""",
    SEVERITY_CTE,
)

OFFENCE_CODE_ENRICHMENT = with_clean(
    """
SELECT c.offence_code, count(*) AS incidents, (any_value(o.offence_code) IS NOT NULL) AS in_catalog,
       any_value(o.offence_name) AS offence_name, any_value(o.nibrs_code) AS nibrs_code,
       any_value(o.crime_against) AS crime_against
FROM clean c LEFT JOIN offence_codes o ON c.offence_code = o.offence_code
GROUP BY c.offence_code
"""
)

SEVERITY_BY_DISTRICT_MONTH = with_clean(
    """
SELECT police_district_name, date_trunc('month', start_date_time)::DATE AS month, severity,
       count(*) AS incidents,
       sum(count(*)) OVER (PARTITION BY police_district_name, date_trunc('month', start_date_time))::BIGINT
         AS district_month_total
FROM sev WHERE start_date_time IS NOT NULL
GROUP BY police_district_name, date_trunc('month', start_date_time), severity
""",
    SEVERITY_CTE,
)

HOURLY_WEEKDAY_PROFILE = with_clean(
    """
SELECT severity, isodow(start_date_time)::INTEGER AS weekday, hour(start_date_time)::INTEGER AS hour,
       count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY severity) AS share
FROM sev WHERE start_date_time IS NOT NULL
GROUP BY severity, isodow(start_date_time), hour(start_date_time)
""",
    SEVERITY_CTE,
)

TOP_BLOCKS_PER_DISTRICT = with_clean(
    """
SELECT police_district_name, rank::INTEGER AS rank, block_address, incidents FROM (
  SELECT police_district_name, block_address, count(*) AS incidents,
         row_number() OVER (PARTITION BY police_district_name ORDER BY count(*) DESC, block_address) AS rank
  FROM clean WHERE block_address IS NOT NULL GROUP BY police_district_name, block_address)
WHERE rank <= 5
"""
)

ROLLING_28DAY_DISTRICT_COUNTS = with_clean(
    """
SELECT police_district_name, day, incidents,
       sum(incidents) OVER (PARTITION BY police_district_name ORDER BY day
                            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)::BIGINT AS rolling_28d
FROM (SELECT police_district_name, start_date_time::DATE AS day, count(*) AS incidents
      FROM clean WHERE start_date_time IS NOT NULL GROUP BY ALL)
"""
)

REPEAT_LOCATION_BURSTS = with_clean(
    """
SELECT city, block_address, max(wc) AS max_window_count,
       min(start_date_time) FILTER (WHERE wc >= 3) AS first_burst_start
FROM (SELECT city, block_address, start_date_time,
             count(*) OVER (PARTITION BY city, block_address ORDER BY start_date_time
                            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS wc
      FROM clean WHERE block_address IS NOT NULL AND start_date_time IS NOT NULL)
GROUP BY city, block_address HAVING max(wc) >= 3
"""
)

SEVERITY_YEAR_OVER_YEAR = with_clean(
    """
SELECT a.year, a.severity, a.incidents, coalesce(b.incidents, 0) AS prev_year_incidents,
       CASE WHEN coalesce(b.incidents, 0) = 0 THEN NULL
            ELSE (a.incidents - b.incidents) / b.incidents END AS pct_change
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.severity = a.severity
""",
    SEVERITY_CTE,
    """y AS (SELECT year(start_date_time)::INTEGER AS year, severity, count(*) AS incidents
      FROM sev WHERE start_date_time IS NOT NULL GROUP BY ALL)""",
)

DISPATCH_DELAY_HISTOGRAM = with_clean(
    """
SELECT severity,
       CASE WHEN d < 0 THEN 'negative' WHEN d < 10 THEN '0-10' WHEN d < 30 THEN '10-30'
            WHEN d < 60 THEN '30-60' WHEN d < 240 THEN '60-240' WHEN d < 1440 THEN '240-1440'
            ELSE '1440+' END AS bucket,
       count(*) AS incidents
FROM (SELECT severity, date_diff('second', start_date_time, dispatch_date_time) / 60.0 AS d FROM sev
      WHERE start_date_time IS NOT NULL AND dispatch_date_time IS NOT NULL)
GROUP BY ALL
""",
    SEVERITY_CTE,
)

DISTRICT_CITY_MISMATCHES = with_clean(
    """
SELECT c.police_district_name, c.city, d.district_number, count(*) AS incidents
FROM clean c JOIN police_districts d ON upper(d.district_name) = c.police_district_name
WHERE NOT coalesce(list_contains(d.cities, c.city), false)
GROUP BY ALL
"""
)

RETIRED_CODE_USAGE = with_clean(
    """
SELECT c.incident_id, c.offence_code, c.start_date_time, o.effective_from, o.retired_on
FROM clean c JOIN offence_codes o ON c.offence_code = o.offence_code
WHERE c.start_date_time IS NOT NULL
  AND (c.start_date_time::DATE < o.effective_from
       OR (o.retired_on IS NOT NULL AND c.start_date_time::DATE >= o.retired_on))
"""
)

DISTRICT_WORKLOAD_PER_OFFICER = with_clean(
    """
SELECT d.district_number, year(s.start_date_time)::INTEGER AS year, d.district_name,
       count(*) AS incidents, count(*) FILTER (WHERE s.severity = 'SEVERE') AS severe,
       d.officers, count(*) / d.officers AS incidents_per_officer
FROM sev s JOIN police_districts d ON upper(d.district_name) = s.police_district_name
WHERE s.start_date_time IS NOT NULL
GROUP BY d.district_number, year(s.start_date_time), d.district_name, d.officers
""",
    SEVERITY_CTE,
)

VALIDITY_BY_AGENCY = with_clean(
    """
SELECT agency, count(*) AS incidents,
       count(*) FILTER (WHERE NOT date_valid) AS invalid_dates,
       count(*) FILTER (WHERE start_date_time IS NULL) AS missing_start,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_coordinates,
       count(*) FILTER (WHERE NOT date_valid) / count(*) AS invalid_share
FROM clean GROUP BY agency
"""
)

DAILY_COUNTS_CALENDAR = with_clean(
    """
SELECT cal.day::DATE AS day, coalesce(d.incidents, 0) AS incidents, coalesce(d.severe, 0) AS severe
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM dd) cal
LEFT JOIN dd d ON d.day = cal.day::DATE
""",
    SEVERITY_CTE,
    """dd AS (SELECT start_date_time::DATE AS day, count(*) AS incidents,
              count(*) FILTER (WHERE severity = 'SEVERE') AS severe
       FROM sev WHERE start_date_time IS NOT NULL GROUP BY ALL)""",
)

DISTRICT_RESPONSE_RANKING = with_clean(
    """
SELECT police_district_name, count(*) AS incidents, avg(d) / 60.0 AS mean_delay_minutes,
       count(*) FILTER (WHERE d <= 600) / count(*) AS within_10_min,
       dense_rank() OVER (ORDER BY sum(d)::DECIMAL(38, 0) / count(*))::INTEGER AS rank
FROM (SELECT police_district_name, date_diff('second', start_date_time, dispatch_date_time) AS d FROM clean
      WHERE start_date_time IS NOT NULL AND dispatch_date_time IS NOT NULL
        AND dispatch_date_time >= start_date_time)
GROUP BY police_district_name
"""
)

UNKNOWN_OFFENCE_NAMES = with_clean(
    """
SELECT crime_name1, count(*) AS incidents, count(*) / (SELECT count(*) FROM clean) AS share
FROM sev WHERE crime_name1 IS NOT NULL AND severity = 'UNKNOWN' GROUP BY crime_name1
""",
    SEVERITY_CTE,
)

CRIME_AGAINST_SHARE_BY_DISTRICT = with_clean(
    """
SELECT c.police_district_name, o.crime_against, count(*) AS incidents,
       sum(count(*)) OVER (PARTITION BY c.police_district_name)::BIGINT AS district_total,
       count(*) / sum(count(*)) OVER (PARTITION BY c.police_district_name) AS share
FROM clean c JOIN offence_codes o ON c.offence_code = o.offence_code
GROUP BY c.police_district_name, o.crime_against
"""
)

VICTIMS_BY_CATEGORY_YEAR = with_clean(
    r"""
SELECT crime_name2, year(start_date_time)::INTEGER AS year, count(*) AS incidents,
       count(v) AS with_victims, sum(v) AS victims_total, max(v) AS max_victims
FROM (SELECT *, CASE WHEN regexp_full_match(victims, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(victims) AS BIGINT) END AS v
      FROM clean WHERE start_date_time IS NOT NULL)
GROUP BY ALL
"""
)

SEVERITY_ROLLUP = with_clean(
    """
SELECT police_district_name, city, severity,
       (3 - (grouping(police_district_name) + grouping(city) + grouping(severity)))::INTEGER AS level,
       count(*) AS incidents
FROM sev GROUP BY ROLLUP (police_district_name, city, severity)
""",
    SEVERITY_CTE,
)

LATEST_TEN_VERSIONS = "SELECT * FROM analysis_versions ORDER BY version_id DESC LIMIT 10"

_KEPT_RAW = f"""
tok AS ({TOKENISED_REPORTS}),
kept_raw AS (
  SELECT * REPLACE (CAST(incident_id AS BIGINT) AS incident_id) FROM tok
  QUALIFY row_number() OVER (PARTITION BY CAST(incident_id AS BIGINT) ORDER BY source_file, source_line) = 1
)
"""

_TOKEN_HITS = " + ".join(f"(CASE WHEN {c} IN ({_TOKENS}) THEN 1 ELSE 0 END)" for c in RECORD_COLUMNS)
_BAD_TS = " + ".join(f"(CASE WHEN {c} IS NOT NULL AND ({_ts(c)}) IS NULL THEN 1 ELSE 0 END)" for c in (
    "dispatch_date_time", "start_date_time", "end_date_time"))
_BAD_XY = " + ".join(f"(CASE WHEN {c} IS NOT NULL AND ({_num(c)}) IS NULL THEN 1 ELSE 0 END)" for c in (
    "latitude", "longitude"))

CLEANING_AUDIT = with_clean(
    f"""
SELECT rule, affected FROM (
  SELECT
    (SELECT sum({_TOKEN_HITS}) FROM incident_reports)::BIGINT AS na_token,
    (SELECT sum({_BAD_TS}) FROM tok)::BIGINT AS bad_timestamp,
    (SELECT sum({_BAD_XY}) FROM tok)::BIGINT AS bad_coordinate,
    (SELECT count(*) FROM typed WHERE lat0 = 0 AND lon0 = 0)::BIGINT AS zero_pair,
    (SELECT count(*) FROM tok WHERE city IS NULL)::BIGINT AS city_default,
    (SELECT count(*) FROM tok WHERE state IS NULL)::BIGINT AS state_default,
    ((SELECT count(*) FROM tok) - (SELECT count(*) FROM clean))::BIGINT AS duplicate_removed,
    (SELECT count(*) FROM kept
     WHERE coalesce(city, 'UNKNOWN') <> {_title(_strip("coalesce(city, 'UNKNOWN')"))})::BIGINT AS city_changed,
    (SELECT count(*) FROM clean WHERE NOT date_valid)::BIGINT AS date_invalid
) UNPIVOT (affected FOR rule IN (na_token, bad_timestamp, bad_coordinate, zero_pair, city_default,
                                 state_default, duplicate_removed, city_changed, date_invalid))
"""
)

QUARANTINED_RECORDS = f"""
WITH tok AS ({TOKENISED_REPORTS}),
chk AS (
  SELECT t.source_file, t.source_line, t.incident_id,
         list_filter([
           CASE WHEN t.incident_id IS NULL THEN 'missing_id' END,
           CASE WHEN ({_ts('t.start_date_time')}) IS NULL THEN 'bad_start' END,
           CASE WHEN (t.latitude IS NOT NULL AND NOT regexp_full_match(t.latitude, '{_NUMBER}'))
                  OR (t.longitude IS NOT NULL AND NOT regexp_full_match(t.longitude, '{_NUMBER}'))
                THEN 'bad_coordinates' END,
           CASE WHEN t.offence_code IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM offence_codes o WHERE o.offence_code = t.offence_code)
                THEN 'unknown_offence' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM tok t
)
SELECT * FROM chk WHERE len(reasons) > 0
"""

DUPLICATE_INCIDENTS = f"""
WITH tok AS ({TOKENISED_REPORTS}),
typed AS (SELECT * REPLACE (CAST(incident_id AS BIGINT) AS incident_id) FROM tok),
firsts AS (
  SELECT incident_id, source_file AS first_file, source_line AS first_line FROM typed
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY source_file, source_line) = 1
)
SELECT t.incident_id, count(*) AS records,
       count(DISTINCT ({", ".join("t." + c for c in RECORD_COLUMNS if c != "incident_id")})) AS distinct_versions,
       any_value(f.first_file) AS first_file, any_value(f.first_line) AS first_line
FROM typed t JOIN firsts f ON t.incident_id IS NOT DISTINCT FROM f.incident_id
GROUP BY t.incident_id HAVING count(*) > 1
"""

_COMPARED = RECORD_COLUMNS[1:]

CORRECTION_FIELD_DIFFS = f"""
WITH tok AS ({TOKENISED_REPORTS}),
typed AS (SELECT * REPLACE (CAST(incident_id AS BIGINT) AS incident_id) FROM tok WHERE incident_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY source_file, source_line) AS rn FROM typed),
pairs AS (
  SELECT l.incident_id, c.column_name, c.later_value, c.kept_value
  FROM ranked l JOIN ranked k ON l.incident_id = k.incident_id AND k.rn = 1 AND l.rn > 1,
  LATERAL (VALUES {", ".join(f"('{c}', l.{c}, k.{c})" for c in _COMPARED)}) AS c(column_name, later_value, kept_value)
)
SELECT incident_id, column_name, count(*) AS differing_records, any_value(kept_value) AS kept_value
FROM pairs WHERE later_value IS DISTINCT FROM kept_value
GROUP BY incident_id, column_name
"""

CITY_SPELLINGS = f"""
WITH tok AS ({TOKENISED_REPORTS})
SELECT city AS raw_city, {_title(_strip("coalesce(city, 'UNKNOWN')"))} AS clean_city, count(*) AS records
FROM tok GROUP BY city
"""

COORDINATE_QUALITY_BY_DISTRICT = f"""
WITH {_KEPT_RAW}
SELECT police_district_name,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(latitude, '{_NUMBER}') OR NOT regexp_full_match(longitude, '{_NUMBER}')
              THEN 'unparseable'
            WHEN {_num('latitude')} = 0 AND {_num('longitude')} = 0 THEN 'zero_pair'
            WHEN abs({_num('latitude')}) > 90 OR abs({_num('longitude')}) > 180 THEN 'out_of_range'
            ELSE 'usable' END AS quality,
       count(*) AS records
FROM kept_raw GROUP BY ALL
"""

FILE_LOAD_SUMMARY = f"""
WITH {_KEPT_RAW}
SELECT t.source_file, count(*) AS records,
       coalesce(any_value(k.kept), 0)::BIGINT AS kept,
       (count(*) - coalesce(any_value(k.kept), 0))::BIGINT AS dropped,
       count(*) FILTER (WHERE t.incident_id IS NULL) AS missing_id,
       min(t.source_line) AS first_line, max(t.source_line) AS last_line
FROM tok t LEFT JOIN (SELECT source_file, count(*) AS kept FROM kept_raw GROUP BY source_file) k
  ON k.source_file = t.source_file
GROUP BY t.source_file
"""

_STORED_COLUMNS = (
    "incident_id, offence_code, cr_number, dispatch_date_time, start_date_time, end_date_time, crime_name1, "
    "crime_name2, crime_name3, police_district_name, block_address, city, state, zip_code, latitude, longitude, "
    r"CASE WHEN regexp_full_match(victims, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(victims) AS INTEGER) END "
    "AS victims, date_valid"
)

STORED_INCIDENTS = with_clean(f"SELECT {_STORED_COLUMNS} FROM clean")

STORED_SEVERITIES = with_clean("SELECT incident_id, crime_name1, severity FROM sev", SEVERITY_CTE)

SELECTED_MONTHS = with_clean(
    "SELECT *, strftime(start_date_time, '%Y-%m') AS start_month FROM clean "
    "WHERE strftime(start_date_time, '%Y-%m') IN ('2019-03', '2023-12')"
)

BUCKET_JOIN = with_clean(
    "SELECT incident_id, offence_code, crime_name1, latitude, longitude, city, state FROM clean "
    "WHERE incident_id IS NOT NULL"
)

SEVERE_HOTSPOTS = with_clean(
    """
SELECT row_number() OVER (ORDER BY severe_incidents DESC, lat_cell, lon_cell)::INTEGER AS rank,
       lat_cell, lon_cell, severe_incidents
FROM (SELECT floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell,
             count(*) AS severe_incidents
      FROM sev WHERE incident_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND severity = 'SEVERE'
      GROUP BY ALL ORDER BY severe_incidents DESC, lat_cell, lon_cell LIMIT 10)
""",
    SEVERITY_CTE,
)

ROW_KEYED_INCIDENTS = with_clean(
    """
SELECT concat_ws('|',
         CASE WHEN incident_id IS NULL THEN '~' ELSE substr(md5(CAST(incident_id AS VARCHAR)), 1, 1) END,
         coalesce(city, '~'),
         coalesce(strftime(start_date_time, '%Y%m%d%H%M%S'), '~'),
         coalesce(lpad(CAST(incident_id AS VARCHAR), 19, '0'), '~')) AS row_key,
       *
FROM clean
"""
)

HARLOW_CREEK_DAILY_Q1_2024 = with_clean(
    """
SELECT start_date_time::DATE AS day, count(*) AS incidents FROM clean
WHERE incident_id IS NOT NULL AND city = 'Harlow Creek'
  AND start_date_time >= TIMESTAMP '2024-01-01 00:00:00' AND start_date_time < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY ALL
"""
)


def column_profile_sql(columns: list[tuple[str, str]]) -> str:
    """Profile of the stored incident table: one UNION ALL branch per (column, type)."""
    branches = [
        f"SELECT '{name}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
        f"(SELECT min(meaning) FROM column_notes WHERE table_name = 'crime_incidents' AND column_name = '{name}') "
        f"AS meaning, count(*) FILTER (WHERE {name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count, "
        "count(*) AS rows FROM stored"
        for i, (name, dtype) in enumerate(columns)
    ]
    return with_clean(" UNION ALL ".join(branches), f"stored AS (SELECT {_STORED_COLUMNS} FROM clean)")


STORED_COLUMN_PROFILE = column_profile_sql(
    [
        ("incident_id", "bigint"),
        ("offence_code", "string"),
        ("cr_number", "string"),
        ("dispatch_date_time", "timestamp_ntz"),
        ("start_date_time", "timestamp_ntz"),
        ("end_date_time", "timestamp_ntz"),
        ("crime_name1", "string"),
        ("crime_name2", "string"),
        ("crime_name3", "string"),
        ("police_district_name", "string"),
        ("block_address", "string"),
        ("city", "string"),
        ("state", "string"),
        ("zip_code", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("victims", "int"),
        ("date_valid", "boolean"),
    ]
)

_EXPORT_COLUMNS = RECORD_COLUMNS[: RECORD_COLUMNS.index("victims") + 1]
UPDATE_ORDER = "received_at, batch_id, batch_line"

UPDATE_ROWS_CTE = f"""
utok AS (SELECT {UPDATE_ORDER}, {", ".join(f"{_na(c)} AS {c}" for c in _EXPORT_COLUMNS)} FROM incident_updates),
urows AS (
  SELECT {UPDATE_ORDER}, CAST(incident_id AS BIGINT) AS incident_id, offence_code, cr_number,
         {_ts('dispatch_date_time')} AS dispatch_date_time,
         {_ts('start_date_time')} AS start_date_time,
         {_ts('end_date_time')} AS end_date_time,
         crime_name1, crime_name2, crime_name3, police_district_name, block_address,
         {_title(_strip("coalesce(city, 'UNKNOWN')"))} AS city,
         coalesce(state, 'MD') AS state, zip_code,
         CASE WHEN {_num('latitude')} = 0 AND {_num('longitude')} = 0 THEN NULL ELSE {_num('latitude')} END
           AS latitude,
         CASE WHEN {_num('latitude')} = 0 AND {_num('longitude')} = 0 THEN NULL ELSE {_num('longitude')} END
           AS longitude,
         victims, CAST(NULL AS VARCHAR) AS agency, CAST(NULL AS VARCHAR) AS place,
         CAST(NULL AS VARCHAR) AS beat, CAST(NULL AS VARCHAR) AS notes,
         coalesce({_ts('end_date_time')} >= {_ts('start_date_time')}, false) AS date_valid
  FROM utok
)
"""

_CLEAN_LIST = ", ".join(RECORD_COLUMNS + ("date_valid",))

INCIDENTS_AFTER_UPDATES = with_clean(
    f"""
SELECT * FROM clean
UNION ALL
SELECT {_CLEAN_LIST} FROM ufirst u
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.incident_id IS NOT DISTINCT FROM u.incident_id)
""",
    UPDATE_ROWS_CTE,
    f"""ufirst AS (SELECT * FROM urows
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY {UPDATE_ORDER}) = 1)""",
)

UPDATE_BATCH_SUMMARY = with_clean(
    f"""
SELECT batch_id, received_at, count(*) AS rows,
       count(*) FILTER (WHERE outcome = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE outcome = 'stored') AS stored,
       count(*) FILTER (WHERE outcome = 'earlier') AS earlier,
       count(*) FILTER (WHERE outcome = 'added') AS added
FROM (
  SELECT batch_id, received_at,
         CASE WHEN incident_id IS NULL THEN 'missing_id'
              WHEN incident_id IN (SELECT incident_id FROM clean WHERE incident_id IS NOT NULL) THEN 'stored'
              WHEN row_number() OVER (PARTITION BY incident_id ORDER BY {UPDATE_ORDER}) > 1 THEN 'earlier'
              ELSE 'added' END AS outcome
  FROM (SELECT {UPDATE_ORDER}, CAST(incident_id AS BIGINT) AS incident_id FROM utok))
GROUP BY batch_id, received_at
""",
    UPDATE_ROWS_CTE,
)

LATE_ARRIVALS = f"""
WITH utok AS (SELECT {UPDATE_ORDER}, {", ".join(f"{_na(c)} AS {c}" for c in _EXPORT_COLUMNS)} FROM incident_updates),
l AS (SELECT batch_id, received_at,
             date_diff('second', {_ts('start_date_time')}, received_at) / 86400.0 AS lag FROM utok)
SELECT batch_id, received_at, count(*) AS rows, count(lag) AS with_start,
       count(*) FILTER (WHERE lag > 30) AS late_30d, count(*) FILTER (WHERE lag > 365) AS late_365d,
       max(lag) AS max_lag_days
FROM l GROUP BY batch_id, received_at
"""

REFRESHED_MONTHS = (
    f"WITH {UPDATE_ROWS_CTE} SELECT batch_id, received_at, strftime(start_date_time, '%Y-%m') AS start_month, "
    "count(*) AS rows FROM urows GROUP BY ALL"
)

WRITTEN_CLEAN_CSV = with_clean(
    """
SELECT CAST(incident_id AS VARCHAR) AS incident_id, offence_code, cr_number,
       strftime(dispatch_date_time, '%Y-%m-%d %H:%M:%S') AS dispatch_date_time,
       strftime(start_date_time, '%Y-%m-%d %H:%M:%S') AS start_date_time,
       strftime(end_date_time, '%Y-%m-%d %H:%M:%S') AS end_date_time,
       crime_name1, crime_name2, crime_name3, police_district_name, block_address,
       nullif(city, '') AS city, nullif(state, '') AS state, zip_code,
       CAST(latitude AS VARCHAR) AS latitude, CAST(longitude AS VARCHAR) AS longitude,
       nullif(victims, '') AS victims, agency, place, beat, notes,
       CASE WHEN date_valid THEN 'True' ELSE 'False' END AS date_valid
FROM clean
"""
)

_ASCII_WS = r"[ \t\n\x{0b}\x{0c}\r]"
_NAME_KEY = (
    f"lower(regexp_replace(regexp_replace(crime_name1, '^{_ASCII_WS}+|{_ASCII_WS}+$', '', 'g'), "
    f"'{_ASCII_WS}+', ' ', 'g'))"
)

OFFENCE_NAME_VARIANTS = with_clean(
    f"""
SELECT name_key, crime_name1, incidents, variants,
       {severity_case('crime_name1')} AS severity, {severity_case('name_key')} AS key_severity
FROM (SELECT name_key, crime_name1, incidents, count(*) OVER (PARTITION BY name_key) AS variants
      FROM (SELECT {_NAME_KEY} AS name_key, crime_name1, count(*) AS incidents
            FROM clean WHERE crime_name1 IS NOT NULL GROUP BY 1, 2))
WHERE variants > 1
"""
)

LATE_REPORT_SHARE = with_clean(
    """
SELECT police_district_name, year(start_date_time)::INTEGER AS year, count(*) AS incidents,
       count(*) FILTER (WHERE d > 86400) AS late_reports, max(d) / 86400.0 AS max_delay_days,
       count(*) FILTER (WHERE d > 86400) / count(*) AS late_share
FROM (SELECT *, date_diff('second', start_date_time, dispatch_date_time) AS d FROM clean
      WHERE start_date_time IS NOT NULL AND dispatch_date_time IS NOT NULL)
GROUP BY police_district_name, year(start_date_time)
"""
)

PLACE_SEVERITY_MIX = with_clean(
    """
SELECT place_category, severity, count(*) AS incidents,
       sum(count(*)) OVER (PARTITION BY place_category)::BIGINT AS category_total,
       count(*) / sum(count(*)) OVER (PARTITION BY place_category) AS share
FROM (SELECT CASE WHEN strpos(place, ' - ') > 0 THEN left(place, strpos(place, ' - ') - 1) ELSE place END
             AS place_category, severity
      FROM sev)
GROUP BY place_category, severity
""",
    SEVERITY_CTE,
)


INCIDENTS_AT_QUIET_BLOCKS = with_clean(
    """
SELECT incident_id, city, block_address, start_date_time, severity FROM sev a
WHERE block_address IS NOT NULL AND start_date_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean b WHERE b.city = a.city AND b.block_address = a.block_address
    AND b.start_date_time < a.start_date_time AND b.start_date_time >= a.start_date_time - INTERVAL 720 HOURS)
""",
    SEVERITY_CTE,
)

ADDRESS_EPISODES = with_clean(
    """
SELECT city, block_address, min(start_date_time) AS first_start, max(start_date_time) AS last_start, count(*) AS incidents,
       CASE WHEN bool_or(severity = 'SEVERE') THEN 'SEVERE' WHEN bool_or(severity = 'MODERATE') THEN 'MODERATE'
            WHEN bool_or(severity = 'MINOR') THEN 'MINOR' ELSE 'UNKNOWN' END AS severity
FROM (SELECT *, sum(begins) OVER (PARTITION BY city, block_address ORDER BY start_date_time) AS episode FROM (
  SELECT *, CASE WHEN start_date_time < lag(start_date_time) OVER (PARTITION BY city, block_address ORDER BY start_date_time)
                 + INTERVAL 24 HOURS THEN 0 ELSE 1 END AS begins
  FROM sev WHERE block_address IS NOT NULL AND start_date_time IS NOT NULL))
GROUP BY city, block_address, episode
""",
    SEVERITY_CTE,
)

PEAK_OPEN_INCIDENTS = with_clean(
    """
SELECT police_district_name, (SELECT count(*) FROM v WHERE v.police_district_name IS NOT DISTINCT FROM o.police_district_name)
       AS incidents, max(open) AS peak_open, arg_min(moment, row(-open, moment)) AS first_peak_at
FROM (SELECT police_district_name, moment,
             sum(change) OVER (PARTITION BY police_district_name ORDER BY moment, change DESC ROWS UNBOUNDED PRECEDING)::BIGINT AS open
      FROM (SELECT police_district_name, start_date_time AS moment, 1 AS change FROM v
            UNION ALL SELECT police_district_name, end_date_time, -1 FROM v)) o
GROUP BY police_district_name
""",
    "v AS (SELECT * FROM clean WHERE date_valid)",
)

SMALLEST_AND_LARGEST_ID = with_clean(
    """
SELECT * FROM clean
WHERE incident_id IN ((SELECT min(incident_id) FROM clean), (SELECT max(incident_id) FROM clean))
"""
)

_CONTENT = ", ".join(RECORD_COLUMNS[1:])

RESTORED_IDS = f"""
WITH tok AS ({TOKENISED_REPORTS}),
held AS (SELECT {_CONTENT}, count(DISTINCT CAST(incident_id AS BIGINT)) AS n, min(CAST(incident_id AS BIGINT)) AS id
         FROM tok WHERE incident_id IS NOT NULL GROUP BY {_CONTENT})
SELECT source_file, source_line, coalesce(n, 0) AS matching_ids, CASE WHEN n = 1 THEN id END AS restored_id
FROM tok LEFT JOIN held ON {" AND ".join(f"tok.{c} IS NOT DISTINCT FROM held.{c}" for c in RECORD_COLUMNS[1:])}
WHERE incident_id IS NULL
"""

SMALLEST_DELIVERY_WITHDRAWN = with_clean(
    f"""
SELECT incident_id, CASE WHEN other IS NULL THEN 'removed' ELSE 'replaced' END AS outcome, other AS replaced_by
FROM (SELECT incident_id, arg_min(batch_id, row({UPDATE_ORDER})) AS first_batch,
             arg_min(batch_id, row({UPDATE_ORDER})) FILTER (WHERE batch_id <> (SELECT min(batch_id) FROM incident_updates)) AS other
      FROM urows GROUP BY incident_id) u
WHERE first_batch = (SELECT min(batch_id) FROM incident_updates)
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.incident_id IS NOT DISTINCT FROM u.incident_id)
""",
    UPDATE_ROWS_CTE,
)

WEEKLY_FORECAST = with_clean(
    """
SELECT police_district_name, week, (SELECT count(*) FROM w WHERE w.week = f.week
         AND w.police_district_name IS NOT DISTINCT FROM h.police_district_name) AS incidents, recent / weeks AS forecast
FROM (SELECT police_district_name, count(*) FILTER (WHERE week >= first_week - 364) AS recent,
             (SELECT least(52, (any_value(first_week) - min(week)) / 7) FROM w, bounds) AS weeks
      FROM w, bounds WHERE week < first_week GROUP BY police_district_name) h,
     (SELECT CAST(unnest(generate_series(first_week, first_week + 84, INTERVAL 7 DAYS)) AS DATE) AS week FROM bounds) f
""",
    "w AS (SELECT police_district_name, CAST(date_trunc('week', start_date_time) AS DATE) AS week "
    "FROM clean WHERE start_date_time IS NOT NULL)",
    "bounds AS (SELECT max(week) - 91 AS first_week FROM w)",
)
