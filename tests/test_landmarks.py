"""Landmarks of yearly series on small invented series, ties included."""

from cardmart.operators import analytics as an


def test_attendance_landmarks(spark):
    df = spark.createDataFrame([("1990", 5), ("1991", 9), ("1992", 9), ("1993", 1), ("1994", 1), ("1995", 3)],
                               "event_year string, total_attendance bigint")
    got = {r.event_year: (r.is_latest, r.is_highest, r.is_lowest) for r in an.attendance_landmarks(df).collect()}
    assert got["1995"] == (True, False, False)
    assert got["1992"] == (False, True, False)
    assert got["1994"] == (False, False, True)
    assert sum(v.count(True) for v in got.values()) == 3


def test_duration_landmarks(spark):
    df = spark.createDataFrame(
        [("1990", 10.0, 600.0), ("1991", 12.0, 720.0), ("1992", 12.0, 720.0), ("1993", 4.0, 240.0),
         ("1994", 99.0, 1.0), ("1995", None, None)],
        "event_year string, mean_minutes double, mean_seconds double")
    got = {r.event_year: r.label for r in an.duration_landmarks(df).collect()}
    assert got == {"1990": None, "1991": None, "1992": "highest", "1993": "lowest", "1994": "latest"}


def test_single_year(spark):
    df = spark.createDataFrame([("2000", 7.0, 1.0)], "event_year string, mean_minutes double, mean_seconds double")
    assert [(r.event_year, r.label) for r in an.duration_landmarks(df).collect()] == [("2000", "latest")]
    empty = spark.createDataFrame([], "event_year string, total_attendance bigint")
    assert an.attendance_landmarks(empty).count() == 0
