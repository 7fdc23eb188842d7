"""Coordinate parsing and text cleaning on hand-made values."""

from __future__ import annotations

import math


from pyspark.sql import functions as F

from tapline.functions.coords import parse_coordinate, valid_latitude, valid_longitude
from tapline.functions.text import clean_text, is_blank, is_padded

CASES = [
    ("35.25", 35.25),
    (" -97.5 ", -97.5),
    ("\t12.5\n", 12.5),
    ("1e2", 100.0),
    ("-.5", -0.5),
    ("5.", 5.0),
    ("999", 999.0),
    ("NaN", "nan"),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    ("", None),
    ("   ", None),
    ("n/a", None),
    ("12,5", None),
    ("1.5d", None),
    ("0x1p3", None),
    ("1_0", None),
    ("nan", None),
    ("inf", None),
    ("abc", None),
    (None, None),
]


def test_parse_coordinate(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    for (text, want), value in zip(CASES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, (text, value)


def test_valid_ranges(spark):
    rows = [(90.0, 180.0), (-90.0, -180.0), (90.5, 0.0), (0.0, 180.1), (float("nan"), 0.0), (float("inf"), 0.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(valid_latitude("lat") & valid_longitude("lon")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_clean_text_merges_forms(spark):
    # A made-up name in composed and decomposed form, with stray blanks and case.
    values = ["Café  Brewing", " café brewing ", "CAFÉ BREWING", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got[:3] == ["café brewing"] * 3
    assert got[3] is None and got[4] is None


def test_blank_and_padded(spark):
    df = spark.createDataFrame([("",), ("  ",), (" x",), ("x ",), ("x",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(is_blank("t"), is_padded("t")).collect()]
    assert got == [(True, False), (True, True), (False, True), (False, True), (False, False), (None, None)]


def test_utc_calendar_fields_ignore_session_zone(spark):
    import datetime as dt

    from tapline.functions.time import utc_date, utc_hour_of_day, utc_hour_start, utc_iso_weekday, utc_week_start

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2025-03-02 23:45 UTC is a Sunday; in Kolkata it is already Monday 05:15.
        instant = dt.datetime(2025, 3, 2, 23, 45, 10, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"), utc_hour_of_day("ts").alias("h"), utc_iso_weekday("ts").alias("w"),
            utc_week_start("ts").alias("week"), F.unix_seconds(utc_hour_start("ts")).alias("hs"),
        ).first()
        assert (row.d, row.h, row.w, row.week) == (dt.date(2025, 3, 2), 23, 7, dt.date(2025, 2, 24))
        assert row.hs == int(dt.datetime(2025, 3, 2, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
