"""Column functions on hand-written rows, in a session whose zone has daylight saving."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions import (
    calendar_parts,
    epoch_exact,
    epoch_rounded,
    epoch_truncated,
    hash_key,
    split_code_label,
    truncate_decimal,
    weekday_number,
)


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1543622399500,), (1541320200000,)], "ts long")
    rows = df.select(
        epoch_exact("ts").alias("e"), epoch_truncated("ts").alias("t"), epoch_rounded("ts").alias("r")
    ).collect()
    assert rows[0].e == dt.datetime(2018, 11, 30, 23, 59, 59, 500000)
    assert rows[0].t == dt.datetime(2018, 11, 30, 23, 59, 59)
    assert rows[0].r == dt.datetime(2018, 12, 1, 0, 0, 0)
    # 2018-11-04 08:30 UTC: inside the New York daylight-saving change day, unshifted.
    assert rows[1].e == dt.datetime(2018, 11, 4, 8, 30)


def test_calendar_and_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 12, 0),), (dt.datetime(2018, 11, 4, 2, 30),)], "t timestamp_ntz")
    parts = calendar_parts("t")
    rows = df.select(
        parts["week"].alias("week"), parts["year"].alias("year"),
        weekday_number("t", "monday0").alias("m0"), weekday_number("t", "sunday0").alias("s0"),
        weekday_number("t", "sunday1").alias("s1"),
    ).collect()
    assert (rows[0].week, rows[0].year) == (1, 2018)
    assert (rows[1].m0, rows[1].s0, rows[1].s1) == (6, 0, 1)


def test_hash_key(spark):
    df = spark.createDataFrame([(338, dt.datetime(2018, 11, 30, 23, 59, 59)), (None, dt.datetime(2018, 1, 1))],
                               "s int, t timestamp_ntz")
    rows = df.select(hash_key("s", "t").alias("h")).collect()
    assert rows[0].h == "deaed3697f36892786e4b5ae25115ab9"
    assert rows[1].h is None


def test_truncate_decimal(spark):
    df = spark.createDataFrame([(200.9,), (-200.9,), (234.49361,), (None,)], "x double")
    rows = df.select(truncate_decimal("x", 0).alias("w"), truncate_decimal("x", 6).alias("s")).collect()
    assert [r.w for r in rows] == [Decimal("200"), Decimal("-200"), Decimal("234"), None]
    assert rows[2].s == Decimal("234.493610")


def test_split_code_label(spark):
    lines = ["  104 =  'NORTH LAND'", '2 = "A=B"', "   799 =  'MARMI' ;", "value i94cntyl", "", "\t5\t=\tX = Y = Z"]
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    code, label = split_code_label("text")
    rows = df.select(code.alias("c"), label.alias("l")).collect()
    assert (rows[0].c, rows[0].l) == (104.0, "NORTHLAND")
    assert (rows[1].c, rows[1].l) == (2.0, "A")
    assert (rows[2].c, rows[2].l) == (799.0, "MARMI;")
    assert (rows[3].c, rows[3].l) == (None, None)
    assert (rows[4].c, rows[4].l) == (None, None)
    assert (rows[5].c, rows[5].l) == (5.0, "X")
