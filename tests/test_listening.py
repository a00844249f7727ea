"""Listening analytics agree with independent SQL, and charts stay right while events arrive late and repeated."""

import pytest

from tablewright.plans import arrivals, listening, star
from tablewright.sources.tables import read_table
from tablewright.streaming import charts
from tests.support import assert_same_rows, duck, rows_of
from tests.test_plans import make_catalog, make_events

CASES = {
    "song_recommendations": (listening.song_recommendations_job, listening.SONG_RECOMMENDATIONS_SQL),
    "listener_retention": (listening.listener_retention_job, listening.LISTENER_RETENTION_SQL),
    "star_versions_comparison": (listening.star_versions_comparison_job, listening.STAR_VERSIONS_COMPARISON_SQL),
    "overstay_report": (arrivals.overstay_report_job, arrivals.OVERSTAY_REPORT_SQL),
    "hourly_charts": (
        lambda spark, root: charts.hourly_charts(read_table(spark, root, "event_log")), charts.HOURLY_SONG_CHARTS_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = data_dir / scale
    assert_same_rows(job(spark, str(root)), duck(root), sql)


def test_empty_logs_give_empty_reports(spark):
    events, catalog = make_events(spark, [dict(page="Home")]), make_catalog(spark, [dict()])
    for report in (
        listening.song_recommendations(events), listening.listener_retention(events),
        listening.star_versions_comparison(events, catalog), charts.hourly_charts(events),
    ):
        assert report.count() == 0


def test_retention_fills_weeks_nobody_listened_in(spark):
    week = 7 * 86_400_000
    monday = 1541376000000  # 2018-11-05 00:00 UTC
    events = make_events(spark, [
        dict(userId="1", ts=monday), dict(userId="01", ts=monday + 2 * week), dict(userId="2", ts=monday + week - 1),
        dict(userId="", ts=monday), dict(userId="3", ts=monday + 3 * week),
    ])
    rows = {(str(r.cohort_week), r.weeks_since): (r.cohort_users, r.active_users, r.retention) for r in listening.listener_retention(events).collect()}
    assert rows == {
        ("2018-11-05", 0): (2, 2, 1.0), ("2018-11-05", 1): (2, 0, 0.0), ("2018-11-05", 2): (2, 1, 0.5),
        ("2018-11-05", 3): (2, 0, 0.0), ("2018-11-26", 0): (1, 1, 1.0),
    }


def test_versions_find_different_songs(spark):
    catalog = make_catalog(spark, [dict(duration=200.9)])
    events = make_events(spark, [
        dict(length=200.9), dict(length=200.9), dict(length=200.1), dict(length=None),
        dict(length=200.9, userAgent="x" * 300),  # fits the warehouse's staging only
    ])
    found = {(r.keyed, r.warehouse, r.lake, r.refresh): r.plays for r in listening.star_versions_comparison(events, catalog).collect()}
    assert found == {
        (True, True, True, True): 2, (False, False, False, True): 1, (False, False, False, False): 1, (True, True, True, False): 1,
    }
    keyed = star.fact_plays_keyed(events, catalog).where("song_id IS NOT NULL").count()
    assert keyed == sum(n for versions, n in found.items() if versions[0])


def test_overstay_depends_on_the_day_asked_for(spark):
    from datetime import date

    columns = "country_name string, visa_type string, dtaddto string, arrdate double, depdate double"
    fact = spark.createDataFrame([
        ("A", "Student", "01101960", 0.0, 9.0),  # leaves on the last permitted day
        ("A", "Student", "01101960", 0.0, 10.0),
        ("A", "Student", "01101960", 5.0, None),
        ("A", "Student", "02301960", 5.0, None),  # no such day
        ("A", "Student", "D/S", 5.0, None),
        (None, None, None, 5.0, None),
    ], columns)

    def report(as_of=None):
        return rows_of(arrivals.overstay_report(fact, as_of).select("country_name", "arrivals", "no_limit", "left_late", "overdue", "overstay_rate"))

    assert report() == [("A", 5, 2, 1, 0, 0.333333), (None, 1, 1, 0, 0, None)]
    assert report(date(1960, 1, 11))[0] == ("A", 5, 2, 1, 1, 0.666667)


def test_charts_follow_late_and_repeated_events(spark, tmp_path):
    hour = 3_600_000
    start = 1541030400000
    first = make_events(spark, [dict(ts=start, song="A"), dict(ts=start + 5, song="B"), dict(ts=start + 30 * hour, song="C")])
    late = make_events(spark, [
        dict(ts=start, song="A", source_file="again", line_no=9),  # the same event from another file
        dict(ts=start + 7, song="B"), dict(ts=start + 8, song=None),
    ])
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"

    def arrive(events, name):
        events.coalesce(1).write.parquet(f"{landing}/delivery={name}")
        charts.hourly_charts_stream(spark, landing, out, f"{out}/_progress")
        return rows_of(charts.read_hourly_charts(spark, out))

    assert [(r[1], r[3], r[4]) for r in arrive(first, "1")] == [(1, "A", 1), (2, "B", 1), (1, "C", 1)]
    stored = arrive(late, "2")
    assert [(r[1], r[3], r[4]) for r in stored] == [(1, "B", 2), (2, "A", 1), (1, "C", 1)]
    assert stored == rows_of(charts.hourly_charts(first.unionByName(late)))
    # A run that finds no new files, or only events that are not plays, changes nothing.
    assert arrive(make_events(spark, [dict(page="Home")]), "3") == stored
