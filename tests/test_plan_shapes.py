"""Physical plans have the shape that scales: filters and pruning reach the scan,
dictionaries are broadcast, and no fact rows pass through a single partition."""

import contextlib
import io

from tablewright.plans import arrivals, playlog, star


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_refresh_fact_pushes_play_filter(spark, data_dir):
    text = plan_text(star.fact_plays_refresh_job(spark, str(data_dir / "sf0.01")))
    assert "EqualTo(page,NextSong)" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_arrivals_fact_prunes_and_broadcasts(spark, data_dir):
    text = plan_text(arrivals.fact_arrivals_job(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "i94port" in line]
    assert scan and all("cicid" not in line and "occup" not in line for line in scan)


def test_per_user_scans_avoid_single_partition(spark, data_dir):
    root = str(data_dir / "sf0.01")
    for df in (playlog.user_level_changes_job(spark, root), star.dim_users_current_job(spark, root),
               playlog.session_summary_job(spark, root)):
        assert "SinglePartition" not in plan_text(df)


def test_keyed_ids_use_range_partitions(spark, data_dir):
    text = plan_text(star.fact_plays_keyed_job(spark, str(data_dir / "sf0.01")))
    # Rows were numbered from a checkpoint; only the per-partition offsets are broadcast.
    assert "BroadcastHashJoin" in text
    assert "Exchange SinglePartition" not in text.split("BroadcastExchange")[0]
