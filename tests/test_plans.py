"""Plan-level behaviour on hand-built rows: profile differences, brute-force
comparisons for windowed and fitted queries, file round trips, and stream restarts."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewright.plans import arrivals, loads, playlog, star
from tablewright.sources.tables import SCHEMAS

EVENT_COLUMNS = [c.split()[0] for c in SCHEMAS["event_log"].split(", ")]


def make_events(spark, rows):
    """rows: dicts with any event_log fields; the rest default to a logged-in play."""
    base = dict(source_file="log_data/2018/11/2018-11-01-events-000.json", line_no=1, artist="Band", auth="Logged In",
                firstName="Lee", gender="F", itemInSession=0, lastName="Ray", length=200.9, level="free",
                location="Town", method="PUT", page="NextSong", registration=1.0, sessionId=338, song="Tune",
                status=200, ts=1541030400000, userAgent="agent", userId="7")
    full = [tuple({**base, **r}[c] for c in EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["event_log"])


def make_catalog(spark, rows):
    base = dict(source_file="song_data/A/A/A/TR1.json", line_no=1, num_songs=1, artist_id="AR1", artist_latitude=None,
                artist_longitude=None, artist_location="", artist_name="Band", song_id="SO1", title="Tune",
                duration=200.1, year=0)
    cols = [c.split()[0] for c in SCHEMAS["song_catalog"].split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], SCHEMAS["song_catalog"])


def test_profiles_differ_on_matching(spark):
    # One play matching two song ids, one unmatched play and one play repeated.
    catalog = make_catalog(spark, [
        dict(song_id="SO1", duration=200.9, source_file="song_data/A/A/A/TR1.json"),
        dict(song_id="SO2", duration=200.9, source_file="song_data/A/A/A/TR2.json"),
    ])
    events = make_events(spark, [
        dict(line_no=1, ts=1541030400000),
        dict(line_no=2, ts=1541030500000, song="Other"),
        dict(line_no=3, ts=1541030600000, itemInSession=1),
        dict(line_no=3, ts=1541030600000, itemInSession=1),
    ])
    keyed = star.fact_plays_keyed(events, catalog).collect()
    assert len(keyed) == 4
    assert sorted(r.song_id or "" for r in keyed) == ["", "SO1", "SO1", "SO1"]
    assert sorted(r.songplay_id for r in keyed) == [1, 2, 3, 4]
    assert star.fact_plays_lake(events, catalog).count() == 6
    assert star.fact_plays_warehouse(events, catalog).count() == 4
    refresh = star.fact_plays_refresh(events, catalog).collect()
    assert len(refresh) == 7


def test_refresh_matches_whole_seconds_only(spark):
    catalog = make_catalog(spark, [dict(duration=200.1)])
    events = make_events(spark, [dict(length=200.9)])
    assert star.fact_plays_refresh(events, catalog).collect()[0].songid == "SO1"
    assert star.fact_plays_keyed(events, catalog).collect()[0].song_id is None
    assert star.fact_plays_lake(events, catalog).count() == 0


def test_users_dimensions(spark):
    events = make_events(spark, [
        dict(line_no=1, ts=1, lastName="Lee", level="free"),
        dict(line_no=2, ts=2, lastName="Kim", level="paid"),
        dict(line_no=3, ts=3, userId="", page="Home"),
    ])
    current = star.dim_users_current(events).collect()
    assert [(r.last_name, r.level) for r in current] == [("Lee", "paid")]
    assert star.dim_users_distinct(events).count() == 2
    assert [(r.last_name, r.level) for r in playlog.users_last_write(events).collect()] == [("Kim", "paid")]
    assert star.dim_time_all_events(events).count() == 1


def test_level_changes_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        user = "10" if i % 3 else str(rng.integers(1, 6))  # one heavy user
        rows.append(dict(line_no=i, ts=int(1541030400000 + rng.integers(0, 40) * 600_000 + i),
                         userId=user, level=rng.choice(["free", "paid"]), sessionId=int(rng.integers(1, 9))))
    events = make_events(spark, rows)
    got = sorted((r.user_id, r.changed_at, r.from_level, r.to_level)
                 for r in playlog.user_level_changes(events, bucket_ms=3_600_000).collect())
    pdf = pd.DataFrame(rows).sort_values(["userId", "ts", "sessionId", "line_no"])
    want = []
    for user, g in pdf.groupby("userId"):
        prev = None
        for r in g.itertuples():
            if prev is not None and r.level != prev:
                want.append((int(user), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ts), prev, r.level))
            prev = r.level
    assert got == sorted(want)


def test_forecast_matches_numpy(spark):
    counts = {"AAA": [5, 7, 9, 11], "BBB": [3, 0, 4], "CCC": [2]}
    rows = []
    for port, per_month in counts.items():
        for m, n in enumerate(per_month, start=1):
            rows += [(2016.0, float(m), port)] * n
    fact = spark.createDataFrame(rows, "i94yr double, i94mon double, i94port string")
    got = {r.port_code: r for r in arrivals.port_arrivals_forecast(fact).collect()}
    for port, per_month in counts.items():
        xs = [2016 * 12 + m - 1 for m in range(1, 5)]
        ys = per_month + [0] * (4 - len(per_month))  # months without arrivals count
        target = 2016 * 12 + 4
        want = np.polyval(np.polyfit(xs, ys, 1), target)
        assert got[port].forecast_arrivals == pytest.approx(max(want, 0.0), rel=1e-6)
        assert (got[port].forecast_year, got[port].forecast_month) == (2016, 5)


def test_keyed_load_second_run_appends_plays_only(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    from tablewright.sources.tables import read_table

    catalog, events = read_table(spark, root, "song_catalog"), read_table(spark, root, "event_log")
    first = dict(loads.load_star_keyed(spark, catalog, events, str(tmp_path / "star")).collect())
    second = dict(loads.load_star_keyed(spark, catalog, events, str(tmp_path / "star")).collect())
    assert {k: second[k] for k in ("songs", "artists", "users", "time")} == {
        k: first[k] for k in ("songs", "artists", "users", "time")}
    assert second["songplays"] == 2 * first["songplays"]
    ids = [r.songplay_id for r in spark.read.parquet(str(tmp_path / "star" / "songplays")).collect()]
    assert sorted(ids) == list(range(1, 2 * first["songplays"] + 1))


def test_lake_load_replaces(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    out = str(tmp_path / "lake")
    first = sorted(loads.load_star_lake(spark, *loads._inputs(spark, root), out).collect())
    second = sorted(loads.load_star_lake(spark, *loads._inputs(spark, root), out).collect())
    assert first == second
