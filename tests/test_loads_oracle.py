"""Load jobs report the table sizes that independent SQL statements predict."""

import pytest

from tablewright.plans import loads
from tests.support import assert_same_rows, duck

CASES = {
    "star_load_keyed": (loads.star_load_keyed_job, loads.STAR_LOAD_KEYED_SQL),
    "star_load_warehouse": (loads.star_load_warehouse_job, loads.STAR_LOAD_WAREHOUSE_SQL),
    "star_load_lake": (loads.star_load_lake_job, loads.STAR_LOAD_LAKE_SQL),
    "star_refresh_hourly": (loads.star_refresh_hourly_job, loads.STAR_REFRESH_HOURLY_SQL),
    "upsert_replay_by_file": (loads.upsert_replay_by_file_job, loads.UPSERT_REPLAY_BY_FILE_SQL),
    "load_append": (loads.load_append_job, loads.LOAD_APPEND_SQL),
    "load_replace": (loads.load_replace_job, loads.LOAD_REPLACE_SQL),
    "tables_non_empty_check": (loads.tables_non_empty_check_job, loads.TABLES_NON_EMPTY_CHECK_SQL),
    "sql_value_checks": (loads.sql_value_checks_job, loads.SQL_VALUE_CHECKS_SQL),
    "star_constraint_audit": (loads.star_constraint_audit_job, loads.STAR_CONSTRAINT_AUDIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = data_dir / scale
    assert_same_rows(job(spark, str(root)), duck(root), sql)
