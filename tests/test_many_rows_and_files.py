"""Work that grows with rows, files or folders is shared out, and is not done again for every batch or field."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators.sinks import parquet_partitioned
from tablewright.plans import listening, loads, star
from tablewright.sources.tables import read_table
from tablewright.streaming import arrivals as months
from tablewright.streaming import charts
from tests.test_plans import make_catalog, make_events


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def writers(folder):
    """The tasks that wrote a table's files."""
    return {re.search(r"part-(\d+)", file.name)[1] for file in folder.rglob("part-*.parquet")}


def test_small_folders_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(100).select((F.col("id") % 50).alias("artist_id"), "id")
    parquet_partitioned(rows, f"{tmp_path}/songs", ["artist_id"], small_folders=True)
    assert len(writers(tmp_path / "songs")) > 1
    assert spark.read.parquet(f"{tmp_path}/songs").count() == 100


def test_small_folders_are_not_left_to_sparks_writer(spark, tmp_path):
    rows = spark.range(30).select((F.col("id") % 10).alias("artist_id"), "id")
    parquet_partitioned(rows, f"{tmp_path}/songs", ["artist_id"], small_folders=True)
    # Spark's writer adds a checksum file, and processes to set permissions, to each file.
    assert not [file for file in tmp_path.glob("songs/artist_id=*/.*")]
    assert (tmp_path / "songs/_SUCCESS").exists()


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, '{"song": "S"}')], "source_file string, line_no int, line string")
    staged = star.stage_events_by_paths(lines)
    assert not any("parse_json" in plan(part) for part in staged)


def counted(monkeypatch, module, name):
    calls, function = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(1) or function(*args))
    return calls


def test_hours_are_ranked_once_a_run(spark, tmp_path, monkeypatch):
    ranked = counted(monkeypatch, charts, "hourly_charts")
    events = make_events(spark, [dict(line_no=i, artist="A", song="S", sessionId=i, ts=0) for i in range(6)])
    events.repartition(3).write.parquet(f"{tmp_path}/landing")
    for runs in (1, 1):  # the second run finds nothing new
        charts.hourly_charts_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/progress")
        assert len(ranked) == runs
    assert [r.plays for r in charts.read_hourly_charts(spark, f"{tmp_path}/out").collect()] == [6]


def test_ranking_that_failed_is_made_up_for(spark, tmp_path, monkeypatch):
    make_events(spark, [dict(artist="A", song="S", ts=0)]).write.parquet(f"{tmp_path}/landing")
    load = lambda: charts.hourly_charts_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/progress")
    with monkeypatch.context() as cut, pytest.raises(ZeroDivisionError):
        cut.setattr(charts, "hourly_charts", lambda *args: 1 / 0)
        load()
    load()
    assert charts.read_hourly_charts(spark, f"{tmp_path}/out").count() == 1


def test_months_are_rebuilt_once_a_run(spark, data_dir, tmp_path, monkeypatch):
    decoded = counted(monkeypatch, months, "decode_arrivals")
    root = str(data_dir / "sf0.001")
    january = read_table(spark, root, "arrivals").where("i94mon = 1")
    january.repartition(3).write.parquet(f"{tmp_path}/landing/delivery=january")
    labels = read_table(spark, root, "label_lines")
    months.monthly_arrivals_stream(
        spark, f"{tmp_path}/landing", labels, f"{tmp_path}/table", f"{tmp_path}/progress", extra_columns="delivery string"
    )
    assert len(decoded) == 1


def test_tasks_that_pair_songs_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(listening, "_HEARD_PER_TASK", 1)
    events = make_events(spark, [dict(line_no=i, artist="A", song=str(i), sessionId=1) for i in range(19)])
    found = listening.song_recommendations(events)
    assert found.count() == 190
    assert "a#" in plan(found) and re.search(r"RepartitionByExpression \[a#\w+\], 19", plan(found))


def test_audit_reads_songs_as_small_folders(spark, tmp_path, monkeypatch):
    make_catalog(spark, [dict()]).write.parquet(f"{tmp_path}/song_catalog.parquet")
    make_events(spark, [dict()]).write.parquet(f"{tmp_path}/event_log.parquet")
    calls = counted(monkeypatch, loads, "read_small_folders")
    assert loads.star_constraint_audit_job(spark, str(tmp_path)).where("passed").count() == 5
    assert len(calls) == 1
