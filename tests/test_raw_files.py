"""Loads from raw files: places in a file, exact text, JSON paths, drifting months."""

import json

import pytest
from pyspark.sql import functions as F
from tablewright.plans import arrivals, lookups, star
from tablewright.plans.playlog import dim_users_history
from tablewright.sources.tables import EVENT_CSV_COLUMNS, EVENT_FIELDS_DDL
from tests.test_plans import make_events

LOG_FIELDS = [field.split()[0] for field in EVENT_FIELDS_DDL.split(", ")]


def write_lines(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows), encoding="utf-8")


def test_lookups_from_csv_keep_text_and_the_last_write(spark, tmp_path):
    def line(**fields):
        row = dict.fromkeys(EVENT_CSV_COLUMNS, "") | dict(userId="7", sessionId="1", itemInSession="0") | fields
        return ",".join('"' + row[c].replace('"', '""') + '"' if row[c] else "" for c in EVENT_CSV_COLUMNS) + "\n"

    head = ",".join(EVENT_CSV_COLUMNS) + "\n"
    odd = ' Say "hi",\nthen go '
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "1.csv").write_text(head + line(artist="late file wins"), encoding="utf-8")
    (tmp_path / "csv" / "2.csv").write_text(head + line(artist="x") + line(artist=odd) + line(song="no artist"), encoding="utf-8")
    got = lookups.load_session_lookup_files(spark, f"{tmp_path}/csv", f"{tmp_path}/out").collect()
    assert [tuple(r) for r in got] == [(7, 1, 0, odd, "", "", "")]
    assert spark.read.parquet(f"{tmp_path}/out/event_extract").count() == 3


def test_paths_decide_by_position(spark):
    log = dict(artist="A", song="S", page="NextSong", userId="", length=234.4936199, more={"artist": "inner"})
    lines = [json.dumps(log), json.dumps(log | {"sessionId": 2**40, "userId": "x"}), "no json", json.dumps({"song": "s" * 256})]
    raw = spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "source_file string, line_no int, line string")
    paths = list(star.LOG_PATHS)
    paths[LOG_FIELDS.index("artist")] = "$.song"
    paths[LOG_FIELDS.index("song")] = "$.more.artist"
    paths[LOG_FIELDS.index("level")] = "$.Page"
    staged = star.stage_events_by_paths(raw, paths)
    (row,) = staged.rows.collect()
    assert (row.artist, row.song, row.level, row.user_id, str(row.length)) == ("S", "inner", None, None, "234.493619")
    assert {(r.line_no, r.reason) for r in staged.rejected.collect()} == {(1, "session_id,user_id"), (2, "line"), (3, "artist")}
    with pytest.raises(ValueError):
        star.stage_events_by_paths(raw, paths[1:])


def test_history_of_users(spark):
    hour = 3_600_000
    shown = [("free", 0), ("free", 5 * hour), ("paid", 5 * hour), ("free", 9 * hour), ("free", 9 * hour)]
    events = make_events(spark, [dict(line_no=i, userId="3", level=level, ts=ts) for i, (level, ts) in enumerate(shown)])
    got = dim_users_history(events).orderBy("version").collect()
    assert [(r.version, r.level, r.plays, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in got] == [
        (1, "free", 2, 0, 5), (2, "paid", 1, 5, 9), (3, "free", 2, 9, None)
    ]


def test_dashboard_star_is_replaced_by_a_second_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    fact = arrivals.fact_arrivals_job(spark, root)
    lines, airports = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("label_lines", "airport_codes"))
    for _ in range(2):
        daily = arrivals.load_arrivals_warehouse(spark, fact, lines, airports, f"{tmp_path}/star")
        assert daily.agg(F.sum("arrivals")).first()[0] == fact.count()
    keys = {"dates": "arrival_date", "ports": "port_code", "countries": "country_code", "visas": "visa_code"}
    for table, key in keys.items():
        stored = spark.read.parquet(f"{tmp_path}/star/{table}")
        assert sorted(r[0] for r in stored.select(key).collect()) == sorted(r[0] for r in daily.select(key).distinct().collect())
