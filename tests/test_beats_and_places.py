"""Beat and place statistics on a few rows with known answers."""

from blotter.operators import statistics


def test_change_is_from_the_year_before_only(spark):
    rows = [("A", "2020-05-01")] * 2 + [("A", "2021-01-01")] * 3 + [("A", "2023-01-01"), (None, "2021-02-02"), ("A", None)]
    clean = spark.createDataFrame(rows, "beat string, t string").selectExpr("beat", "CAST(t AS timestamp_ntz) AS start_date_time")
    found = {(r.beat, r.year): (r.incidents, r.prev_year_incidents, r.pct_change) for r in statistics.beat_year_over_year(clean).collect()}
    assert found == {("A", 2020): (2, 0, None), ("A", 2021): (3, 2, 0.5), ("A", 2023): (1, 0, None), (None, 2021): (1, 0, None)}


def test_victims_are_summed_where_known(spark):
    rows = [("Street - Car", "Homicide", "2"), ("Street", "HOMICIDE", "0"), ("Street", "homicide", "x"), (None, "unlisted", None)]
    clean = spark.createDataFrame(rows, "place string, crime_name1 string, victims string")
    found = {tuple(r) for r in statistics.victims_by_place_category(clean).collect()}
    assert found == {("Street", "SEVERE", 3, 1, 2), (None, "UNKNOWN", 1, 0, None)}
