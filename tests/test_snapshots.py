"""Readers see the tables of a load all at once, or those of the load before."""

import pytest
from tablewright.plans import loads, star
from tests.test_plans import make_catalog, make_events


def test_refresh_counts_staged_tuples_once(spark, tmp_path):
    # Durations that staging cuts to the same whole second, and a title too long to be staged.
    catalog = make_catalog(spark, [dict(line_no=1, duration=200.9), dict(line_no=2, duration=200.1), dict(line_no=3, song_id="S9", title="x" * 300)])
    report = loads.refresh_star(spark, catalog, make_events(spark, [dict()]), str(tmp_path / "star"))
    assert {r.table: r.rows for r in report.collect()}["songs"] == 1
