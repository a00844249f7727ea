"""Loads that see their input in parts end where one load of everything would."""

import pytest
from pyspark.sql import functions as F
from tablewright.plans import arrivals
from tablewright.plans.playlog import session_gaps
from tablewright.sources.tables import read_table
from tablewright.streaming.arrivals import monthly_arrivals_stream, stored_month_counts


def test_month_in_parts_and_delivered_again(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    lines, all_months = read_table(spark, root, "label_lines"), read_table(spark, root, "arrivals")
    months = all_months.where("i94mon in (1, 2)")
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/immigration"

    def load():
        monthly_arrivals_stream(spark, landing, lines, table, f"{tmp_path}/progress", extra_columns="delivery string")
        return {r.i94mon: r.rows for r in stored_month_counts(spark, table).collect()}

    def expected(rows):
        fact = arrivals.decode_arrivals(rows, arrivals.country_labels(lines), arrivals.visa_labels(lines))
        return {r.i94mon: r["count"] for r in fact.groupBy("i94mon").count().collect()}

    for month in (1, 2):
        months.where(F.col("i94mon") == month).repartition(4).write.parquet(f"{landing}/delivery=month-{month}")
    assert load() == expected(months)
    fewer = months.where("i94mon = 1").orderBy("cicid").limit(5)
    fewer.coalesce(1).write.parquet(f"{landing}/delivery=month-1-again")
    assert load() == expected(fewer.unionByName(months.where("i94mon = 2")))


def test_session_gaps(spark):
    plays = [(1, 0), (1, 300_000), (1, 900_500), (1, 900_500), (2, 0), (3, 5), (3, 400_005)]
    events = spark.createDataFrame(plays, "sessionId bigint, ts bigint").withColumn("page", F.lit("NextSong"))
    got = {tuple(r) for r in session_gaps(events).collect()}
    assert got == {(1, 1, 600.5), (3, 1, 400.0)}


def test_origin_trend_counts_missing_months(spark):
    rows = [("A", "P", 2015.0, 12.0)] * 3 + [("A", "P", 2016.0, 1.0)] * 5 + [("A", "P", 2016.0, 3.0)] * 2 + [(None, "P", 2016.0, 2.0)]
    fact = spark.createDataFrame(rows, "country_name string, i94port string, i94yr double, i94mon double")
    got = {(r.country_name, r.i94mon): (r.arrivals, r.change) for r in arrivals.arrivals_origin_trend(fact).collect()}
    assert got == {("A", 12.0): (3, None), ("A", 1.0): (5, 2), ("A", 3.0): (2, 2), (None, 2.0): (1, 1)}


def test_months_are_pruned_and_missing_months_kept(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    lines, arrived = read_table(spark, root, "label_lines"), read_table(spark, root, "arrivals").where("i94mon = 1").limit(300)
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/immigration"
    rows = arrived.withColumn("i94mon", F.when(F.col("cicid") % 3 == 0, F.lit(None)).otherwise(F.col("i94mon")))
    rows.coalesce(1).write.parquet(f"{landing}/delivery=one")
    monthly_arrivals_stream(spark, landing, lines, table, f"{tmp_path}/progress", extra_columns="delivery string")
    fact = arrivals.decode_arrivals(rows, arrivals.country_labels(lines), arrivals.visa_labels(lines))
    got = {r.i94mon: r.rows for r in stored_month_counts(spark, table).collect()}
    assert got == {r.i94mon: r["count"] for r in fact.groupBy("i94mon").count().collect()} and None in got
