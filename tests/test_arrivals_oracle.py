"""Arrivals lake queries agree with independent SQL statements."""

import pytest

from tablewright.plans import arrivals
from tests.support import assert_same_rows, duck

CASES = {
    "arrivals_union_months": (arrivals.arrivals_union_months_job, arrivals.ARRIVALS_UNION_MONTHS_SQL),
    "country_labels": (arrivals.country_labels_job, arrivals.COUNTRY_LABELS_SQL),
    "visa_labels": (arrivals.visa_labels_job, arrivals.VISA_LABELS_SQL),
    "fact_arrivals": (arrivals.fact_arrivals_job, arrivals.FACT_ARRIVALS_SQL),
    "dim_cities": (arrivals.dim_cities_job, arrivals.DIM_CITIES_SQL),
    "dim_airports": (arrivals.dim_airports_job, arrivals.DIM_AIRPORTS_SQL),
    "arrivals_with_airport": (arrivals.arrivals_with_airport_job, arrivals.ARRIVALS_WITH_AIRPORT_SQL),
    "arrivals_with_state_demographics": (
        arrivals.arrivals_with_state_demographics_job,
        arrivals.ARRIVALS_WITH_STATE_DEMOGRAPHICS_SQL,
    ),
    "busiest_ports": (arrivals.busiest_ports_job, arrivals.BUSIEST_PORTS_SQL),
    "busiest_port_months": (arrivals.busiest_port_months_job, arrivals.BUSIEST_PORT_MONTHS_SQL),
    "arrivals_by_country_month": (arrivals.arrivals_by_country_month_job, arrivals.ARRIVALS_BY_COUNTRY_MONTH_SQL),
    "visa_mix_by_state": (arrivals.visa_mix_by_state_job, arrivals.VISA_MIX_BY_STATE_SQL),
    "arrivals_decode_loss_report": (
        arrivals.arrivals_decode_loss_report_job,
        arrivals.ARRIVALS_DECODE_LOSS_REPORT_SQL,
    ),
    "arrivals_lake_load": (arrivals.arrivals_lake_load_job, arrivals.ARRIVALS_LAKE_LOAD_SQL),
    "sql_over_views": (arrivals.sql_over_views_job, arrivals.SQL_OVER_VIEWS_SQL),
    "write_once_guard": (arrivals.write_once_guard_job, arrivals.WRITE_ONCE_GUARD_SQL),
}


# These write a folder per (year, month, port); the smallest scale keeps them quick.
WRITES_LAKE = {"arrivals_lake_load", "sql_over_views"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(CASES) - WRITES_LAKE))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = data_dir / scale
    assert_same_rows(job(spark, str(root)), duck(root), sql)


@pytest.mark.parametrize("name", sorted(WRITES_LAKE))
def test_lake_writes_match_sql(spark, data_dir, name):
    job, sql = CASES[name]
    root = data_dir / "sf0.001"
    assert_same_rows(job(spark, str(root)), duck(root), sql)
