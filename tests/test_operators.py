"""Operators on small hand-built tables, checked against brute force in Python."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewright.operators.ids import sequence_id
from tablewright.operators.merge import insert_if_absent, upsert_columns, upsert_rows
from tablewright.operators.relational import lookup_first, top_k, union_aligned
from tablewright.operators.sinks import csv_export_quoted, read_quoted_csv


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_sequence_id_is_consecutive_in_order(spark, partitions):
    rows = [(k % 7, k % 5, f"r{k}") for k in range(200)] + [(3, 3, "dup"), (3, 3, "dup")]
    df = spark.createDataFrame(rows, "a int, b int, tag string").repartition(5)
    got = sequence_id(df, "id", order_by=["a", "b", "tag"], start=1, partitions=partitions).collect()
    got = sorted(got, key=lambda r: r.id)
    assert [r.id for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b, r.tag) for r in got] == sorted(rows)


def test_sequence_id_any_order_from_zero(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    ids = sorted(r.sid for r in sequence_id(df, "sid", start=0).collect())
    assert ids == list(range(1000))


USERS = "user_id int, first_name string, level string"
PLAYS = "user_id int, first_name string, level string, ts long"


def test_merges(spark):
    stored = spark.createDataFrame([(1, "Lee", "free"), (2, None, "free")], USERS)
    new = spark.createDataFrame(
        [(1, "Kim", "paid", 20), (1, "Ann", "free", 10), (2, "Set", "paid", 5), (3, "Neu", "free", 1), (3, "Alt", "paid", 2)],
        PLAYS,
    )
    kept = {r.user_id: (r.first_name, r.level) for r in insert_if_absent(stored, new, ["user_id"], ["ts"]).collect()}
    assert kept == {1: ("Lee", "free"), 2: (None, "free"), 3: ("Neu", "free")}
    upd = {r.user_id: (r.first_name, r.level) for r in upsert_columns(stored, new, ["user_id"], ["level"], ["ts"]).collect()}
    assert upd == {1: ("Lee", "paid"), 2: (None, "paid"), 3: ("Neu", "paid")}
    last = {r.user_id: (r.first_name, r.level) for r in upsert_rows(stored, new, ["user_id"], ["ts"]).collect()}
    assert last == {1: ("Kim", "paid"), 2: ("Set", "paid"), 3: ("Alt", "paid")}
    # Merging the same rows again changes nothing.
    once = upsert_columns(stored, new, ["user_id"], ["level"], ["ts"])
    twice = upsert_columns(once, new, ["user_id"], ["level"], ["ts"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_lookup_first_keeps_rows(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "k string")
    table = spark.createDataFrame([("a", "S2"), ("a", "S1"), ("b", "S9"), (None, "S0")], "k string, song string")
    out = lookup_first(left, table, ["k"], ["k"], ["song"], {"song": "song"}).collect()
    assert len(out) == 5
    assert sorted((r.k or "", r.song or "") for r in out) == [("", ""), ("a", "S1"), ("a", "S1"), ("b", "S9"), ("z", "")]


def test_top_k_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "name string, n long")
    assert [r.name for r in top_k(df, "n", 3, ["name"]).collect()] == ["c", "a", "b"]


def test_union_aligned(spark):
    jan = spark.createDataFrame([(1.0, "A")], "cicid double, port string")
    jun = spark.createDataFrame([("B", 2.0, 9.0)], "port string, cicid double, validres double")
    rows = union_aligned(jan, jun)
    assert rows.columns == ["cicid", "port", "validres"]
    assert sorted(rows.collect(), key=lambda r: r.cicid) == [(1.0, "A", None), (2.0, "B", 9.0)]


def test_csv_round_trip(spark, tmp_path):
    # Made-up values with the characters that break naive CSV handling.
    rows = [(' Outer , "quoted" ', "", "Ünïcødé & co"), ("plain", "  ", 'a""b'), ("x,y", "line", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_export_quoted(df, str(tmp_path / "out"))
    back = read_quoted_csv(spark, str(tmp_path / "out"), ["a", "b", "c"]).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert text.startswith('"a","b","c"')
