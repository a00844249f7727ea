"""Lookup tables, arrivals and stored loads on a few rows whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F
from tablewright.operators.ids import running_sums
from tablewright.operators.sinks import keyed_table_write, parquet_partitioned
from tablewright.plans import arrivals, loads, lookups
from tablewright.sources.tables import SCHEMAS
from tests.test_plans import make_catalog, make_events


def table(spark, name, rows):
    """An input table from dicts; columns that a row leaves out are null."""
    names = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SCHEMAS[name])


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


@pytest.fixture(scope="module")
def extract(spark):
    csv = dict.fromkeys(lookups.EVENT_CSV_COLUMNS, "") | dict(
        artist="Band", firstName="Ann", lastName="Lee", song="Tune", length="10.5", sessionId="1", itemInSession="0",
        userId="7", source_file="event_data/2018-11-01-events-000.csv", line_no=2,
    )
    rows = [
        csv,
        csv | dict(artist="Later", line_no=3),  # the same session and item: this one stays
        csv | dict(artist="", song="", line_no=4, itemInSession="1"),  # not a play
        csv | dict(userId="8", firstName="Bo", sessionId="2", line_no=5),
        csv | dict(userId="", firstName="", lastName="", sessionId="3", line_no=6),  # no listener
        csv | dict(itemInSession="10", song="B", line_no=7),
        csv | dict(itemInSession="9", song="A", length="", line_no=8),
    ]
    return lookups.event_extract(table(spark, "event_csv", rows), keep_order=True)


def test_lookup_tables(extract):
    by_session = lookups.plays_by_session(extract)
    assert tuples(by_session) == [
        (1, 0, "Later", "Tune", 10.5), (1, 10, "Band", "B", 10.5), (1, 9, "Band", "A", None),
        (2, 0, "Band", "Tune", 10.5), (3, 0, "Band", "Tune", 10.5),
    ]
    assert tuples(lookups.song_at_session_item(by_session, 1, 0)) == [("Later", "Tune", 10.5)]
    assert tuples(lookups.song_at_session_item(by_session, 1, 5)) == []
    playlist = lookups.session_playlist(lookups.plays_by_user_session(extract), 7, 1).collect()
    assert [tuple(r) for r in playlist] == [
        (0, "Later", "Tune", "Ann", "Lee"), (9, "Band", "A", "Ann", "Lee"), (10, "Band", "B", "Ann", "Lee")
    ]
    listeners = lookups.listeners_by_song(extract)
    assert tuples(lookups.song_listeners(listeners, "Tune")) == tuples(lookups.song_listeners(listeners)) == [("Ann", "Lee"), ("Bo", "Lee")]


def test_keyed_table_splits_a_hot_key_over_files_in_order(spark, tmp_path):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 5).otherwise(F.col("id")).alias("k"), F.col("id").alias("at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed_table_write(rows, f"{tmp_path}/t", ["k"], ["at"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    place = F.struct("k", "at")
    stored = spark.read.parquet(f"{tmp_path}/t").groupBy("_metadata.file_path")
    files = stored.agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n")).orderBy("first").collect()
    assert sum(f.n for f in files) == 4000
    assert sum(f.first.k == 5 for f in files) > 2
    assert all(f.last < g.first for f, g in zip(files, files[1:]))


@pytest.fixture(scope="module")
def fact(spark):
    row = dict(
        cicid=1.0, i94yr=2016.0, i94mon=1.0, i94res=101.0, i94port="NYC", i94visa=1.0, i94addr="NY", arrdate=20454.0,
        count=1.0, admnum=1.0, visatype="B1",
    )
    first = table(spark, "arrivals", [
        row, row | dict(cicid=2.0),  # equal in all columns of the fact: one row
        row | dict(admnum=2.0), row | dict(admnum=3.0, i94port="LOS", i94addr=None),
        row | dict(admnum=4.0, i94res=999.0), row | dict(admnum=5.0, i94visa=None),  # codes without a label
    ])
    second = table(spark, "arrivals_drift", [row | dict(i94mon=2.0, admnum=6.0, i94visa=2.0, i94port="XXX", i94addr="ny")])
    countries = spark.createDataFrame([(101.0, "ALBANIA")], "country_code double, country_name string")
    visas = spark.createDataFrame([(1.0, "Business"), (2.0, "Pleasure")], "visa_code double, visa_type string")
    return arrivals.decode_arrivals(arrivals.arrivals_union_months(first, second), countries, visas)


def test_arrivals_fact_and_rankings(fact):
    assert tuples(fact, "admnum", "i94mon", "country_name", "visa_type") == [
        (1.0, 1.0, "ALBANIA", "Business"), (2.0, 1.0, "ALBANIA", "Business"),
        (3.0, 1.0, "ALBANIA", "Business"), (6.0, 2.0, "ALBANIA", "Pleasure"),
    ]
    assert [tuple(r) for r in arrivals.busiest_ports(fact, k=2).collect()] == [("NYC", 2), ("LOS", 1)]
    assert arrivals.busiest_ports(fact, year=2015).collect() == []
    months = arrivals.busiest_port_months(fact).select("month_code", "port_code", "immigrant_visits").collect()
    assert [tuple(r) for r in months] == [(1.0, "NYC", 2), (1.0, "LOS", 1), (2.0, "XXX", 1)]
    assert tuples(arrivals.arrivals_by_country_month(fact), "i94mon", "arrivals") == [(1.0, 3), (2.0, 1)]
    assert tuples(arrivals.visa_mix_by_state(fact), "i94addr", "visa_type", "share") == [
        ("NY", "Business", 1.0), ("ny", "Pleasure", 1.0), (None, "Business", 1.0)
    ]


def test_airports_and_states_never_multiply_arrivals(spark, fact):
    airports = table(spark, "airport_codes", [
        dict(ident="K2", name="Second", type="small_airport", iata_code="NYC"),
        dict(ident="K1", name="First", type="large_airport", iata_code="NYC"),
        dict(ident="K3", name="None", type="heliport"),
    ])
    with_airport = arrivals.arrivals_with_airport(fact, airports)
    assert tuples(with_airport, "admnum", "airport_ident") == [(1.0, "K1"), (2.0, "K1"), (3.0, None), (6.0, None)]
    assert tuples(arrivals.arrivals_airport_traffic(with_airport), "i94mon", "airport_type", "arrivals") == [
        (1.0, "large_airport", 2), (1.0, None, 1), (2.0, None, 1)
    ]
    city = dict(city="Albany", state_code="NY", total_population=100, race="White")
    cities = table(spark, "city_demographics", [
        city, city | dict(race="Asian"), city | dict(city="Buffalo", total_population=20), city | dict(city="Utica", total_population=None)
    ])
    with_state = arrivals.arrivals_with_state_demographics(fact, cities)
    assert tuples(with_state, "admnum", "state_population") == [(1.0, 120), (2.0, 120), (3.0, None), (6.0, None)]


def test_partitioned_write_replaces_the_table(spark, tmp_path):
    out = f"{tmp_path}/t"
    rows = spark.createDataFrame([(1, 2018, 11), (2, 2018, 12), (3, 2018, 12)], "id int, year int, month int")
    parquet_partitioned(rows, out, ["year", "month"])
    assert tuples(spark.read.parquet(f"{out}/year=2018/month=12")) == [(2,), (3,)]
    parquet_partitioned(rows.where("id = 3"), out, ["year", "month"])
    assert tuples(spark.read.parquet(out)) == [(3, 2018, 12)]


def test_running_sums(spark):
    rows = spark.range(1000).select(F.format_string("f%03d", "id").alias("f"), "id", F.lit(1).alias("one")).repartition(7)
    got = running_sums(rows, ["id", "one"], "f").collect()
    assert sorted(tuple(r) for r in got) == [(f"f{i:03d}", i * (i + 1) // 2, i + 1) for i in range(1000)]
    assert running_sums(rows.limit(0), ["id"], "f").collect() == []


def test_warehouse_load_doubles_and_refresh_replaces(spark, tmp_path):
    catalog = make_catalog(spark, [dict(duration=200.9)])
    events = make_events(spark, [dict(line_no=1), dict(line_no=2, song="Other", ts=1541030500000)])
    # A second run appends to the warehouse tables and replaces those of the refresh.
    for load, growth in ((loads.load_star_warehouse, 2), (loads.refresh_star, 1)):
        out = f"{tmp_path}/{load.__name__}"
        counts = [{r[0]: r[1] for r in load(spark, catalog, events, out).collect()} for _ in range(2)]
        assert all(counts[0].values())
        assert counts[1] == {name: growth * n for name, n in counts[0].items()}
