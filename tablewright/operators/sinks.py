"""Table writes: replace, partitioned replace, write-once, append, keyed layouts, CSV export.

Partitioned writes first rebalance rows on the partition columns (an AQE
rebalance splits a hot partition value over several files instead of one
task), so a value holding a third of the rows does not become one huge task.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablewright.operators.small_folders import fill_small_folders, in_small_folders, mounted_folder


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def parquet_partitioned(df: DataFrame, path: str, by: list[str], small_folders: bool = False) -> None:
    """Replace a whole table, one folder per value of the ``by`` columns.

    ``small_folders``: there are very many of them with few rows each.  On a mounted file system
    Spark's writer then only empties the table, see :mod:`tablewright.operators.small_folders`.
    """
    folder = mounted_folder(df.sparkSession, path) if small_folders else None
    rows = df.limit(0) if folder else in_small_folders(df, by) if small_folders else df.hint("rebalance", *by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(not folder).lower())
        .partitionBy(*by)
        .parquet(path)
    )
    if folder:
        fill_small_folders(df, folder, by)
        Path(folder, "_SUCCESS").touch()


def parquet_replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def parquet_write_once(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Write only if nothing exists at ``path`` (even an empty folder blocks the write)."""
    writer = (df.hint("rebalance", *by) if by else df).write.mode("ignore")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def keyed_table_write(df: DataFrame, path: str, key: list[str], clustering: list[str]) -> None:
    """Lay a table out for lookups of one key.

    It is range-partitioned and sorted by key plus clustering columns (so a key with
    very many rows is split over files), so row-group statistics let a lookup skip
    almost every file and row group.  Text keys also get Bloom filters: a key that is
    not stored, but lies between two that are, then reads nothing.  Their size follows
    the number of distinct values.
    """
    writer = df.repartitionByRange(*key, *clustering).sortWithinPartitions(*key, *clustering).write.mode("overwrite")
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for name in key:
        if isinstance(df.schema[name].dataType, StringType):
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(path)


def csv_export_quoted(df: DataFrame, path: str) -> None:
    """Write headed CSV part files with every field quoted and inner quotes doubled.

    Outer spaces are kept (Spark trims them on write by default) and empty text
    is written as a quoted empty field, so it reads back as empty text.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`csv_export_quoted` back as text columns, unchanged."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def create_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create (or recreate) a catalog table stored as Parquet at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def load_append(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Append ``rows`` to a catalog table by column position; return the table's row count."""
    rows.write.insertInto(table)
    return spark.table(table).count()


def load_replace(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Empty a catalog table and refill it from ``rows`` (by position); return its row count."""
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table).count()


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name each frame as a session view, for ad hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Register ``tables`` as views and answer ``sql`` (with named ``args``) over them."""
    register_views(spark, tables)
    return spark.sql(sql, args or {})


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """Read a Parquet table with a declared schema, or None when the path does not exist."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
