"""Lookups in keyed tables read only the row groups that may hold the key."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.sinks import keyed_table_write


@pytest.fixture
def plain_plans(spark):
    """Plans whose scan can be asked for its row count after a run."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def rows_read(df) -> tuple[int, int]:
    """Rows found, and rows that the scan read to find them."""
    found = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return found, scan.metrics().apply("numOutputRows").value()


def test_song_lookup_skips_row_groups(spark, tmp_path, plain_plans):
    # Titles that are too many and too long to be stored as a dictionary.
    title = F.concat(F.lpad(F.col("id").cast("string"), 8, "0"), F.sha2(F.col("id").cast("string"), 256))
    songs = spark.range(0, 200_000, 2).select(title.alias("song"), F.col("id").cast("int").alias("user_id"))
    stored = str(tmp_path / "keyed")
    keyed_table_write(songs, stored, ["song"], ["user_id"])
    table = spark.read.parquet(stored)
    present, absent = (spark.range(i, i + 1).select(title).first()[0] for i in (100_000, 100_001))

    found, read = rows_read(table.where(F.col("song") == present))
    assert found == 1 and read < songs.count() / 4
    assert rows_read(table.where(F.col("song") == absent)) == (0, 0)

    # Without the filters, statistics alone send the absent song to the row group around it.
    plain = str(tmp_path / "plain")
    songs.repartitionByRange("song").sortWithinPartitions("song").write.parquet(plain)
    found, read = rows_read(spark.read.parquet(plain).where(F.col("song") == absent))
    assert found == 0 and read > 0
