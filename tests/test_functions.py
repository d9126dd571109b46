"""Parsing and elapsed time on values written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions.durations import elapsed_days, elapsed_hours
from vitrine.functions.text import parse_timestamp, parse_whole_number
from vitrine.operators.dedup import dedup_by_key


def test_scores_end_where_the_text_ends(spark):
    rows = {"5": 5, " 5 ": 5, "": 0, "  ": 0, "5\n": None, "\n": None, "x": None, "4.0": None}
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    assert {r.t: r.n for r in df.select("t", parse_whole_number(F.col("t")).alias("n")).collect()} == rows


def test_dates_take_any_fraction_and_no_padding(spark):
    day = dt.datetime(2018, 1, 1)
    rows = {"2018-01-01": day, "2018-01-01 00:00:00.5": day.replace(microsecond=500_000),
            "2018-01-01 00:00:00.12345678": day.replace(microsecond=123_456), "  ": dt.datetime(1900, 1, 1),
            "2018-01-01\n": None, " 2018-01-01 ": None, "2018-02-30": None}
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    assert {r.t: r.d for r in df.select("t", parse_timestamp(F.col("t")).alias("d")).collect()} == rows


def test_elapsed_time_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        start, end = (F.lit(t).cast("timestamp_ntz") for t in ("2017-10-15 00:00:00", "2017-10-16 00:30:00"))
        row = spark.range(1).select(elapsed_hours(start, end), elapsed_days(start, end), elapsed_days(end, start)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (24.5, 1, -2)


def test_rows_that_differ_leave_one_for_their_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 3)], "k string, v int")
    assert sorted(r.k for r in dedup_by_key(df, ["k"]).collect()) == ["a", "b"]
