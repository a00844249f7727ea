"""WARC files and a fixity audit that compares replicas by hash trees.

Every record is hashed with its offset.  Records are gathered by ranges of offsets,
ranges by sixteens and so on up to one root per file, each node hashing its children
in order.  Two replicas of a file are equal if their roots are; below a pair of
roots that differ, only branches that differ are followed.  An audit of sound
replicas thus compares one row per file, and finding a damaged record takes a few
small joins however large the files are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import materialize

_VERSION, _END = "WARC/1.0\r\n", "\r\n\r\n"

RANGE_BYTES, FANOUT = 1 << 18, 16


def warc_record(uri: Column, record_id: Column, payload: Column, date: str) -> Column:
    """A resource record without its closing blank lines; nulls count as empty.

    ``date`` is when the pages were fetched, such as ``2024-05-01T00:00:00Z``.
    """
    uri, record_id, payload = (F.coalesce(c.cast("string"), F.lit("")) for c in (uri, record_id, payload))
    return F.concat(
        F.lit(_VERSION + "WARC-Type: resource\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Record-ID: <urn:record:"), record_id,
        F.lit(f">\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"),
        F.lit(_END), payload,
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the one text column of ``records`` as compressed WARC files, a file per partition, in the order given."""
    records.write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_warc(spark: SparkSession, folder: str, name: str = r"[^/]+$") -> DataFrame:
    """``(file, offset, length, digest)`` of all records, offsets before compression.

    ``name`` is the pattern that finds a file's name in its path.  Files are cut at
    version lines, which is where offsets point; length and digest are of the bytes that
    follow (for a file's last record, with its closing blank lines).  A payload may quote a
    version line itself: what stands within the ``Content-Length`` of an earlier record
    belongs to that one, and the digest is then one of its parts' digests.

    Contents are hashed as they are, whatever their encoding, where they are read; only
    hashes are brought together to add up offsets within a file.
    """
    value, raw, version = F.col("value"), F.col("value").cast("binary"), F.lit(_VERSION)
    body = F.when(F.startswith(value, version), F.substring(raw, F.lit(len(_VERSION) + 1), F.octet_length(value))).otherwise(raw)
    header = F.regexp_replace(F.substring_index(value, _END, 1), "^" + _VERSION.replace(".", "[.]"), "")
    declared = F.regexp_extract(header, r"(?i)(?:^|\n)Content-Length:[ ]*(\d{1,18})", 1).try_cast("bigint")
    pieces = spark.read.option("lineSep", _END + _VERSION).text(folder).select(
        F.regexp_extract("_metadata.file_path", name, 0).alias("file"),
        F.monotonically_increasing_id().alias("at"),
        F.octet_length(body).cast("bigint").alias("length"),
        F.sha2(body, 256).alias("digest"),
        (F.octet_length(header) + len(_END) + F.coalesce(declared, F.lit(0))).alias("whole"),
    )
    between = len(_END + _VERSION)
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumn("offset", F.coalesce(F.sum(F.col("length") + between).over(before), F.lit(0)))
    inside = F.coalesce(F.max(F.col("offset") + F.col("whole")).over(before) > F.col("offset"), F.lit(False))
    numbered = placed.withColumn("inside", inside).withColumn("record", F.count_if(~F.col("inside")).over(upto))
    records = numbered.groupBy("file", "record").agg(
        F.min("offset").alias("offset"),
        (F.sum(F.col("length") + between) - between).alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "digest")))["digest"].alias("digests"),
    )
    joined = F.sha2(F.array_join("digests", "").cast("binary"), 256)
    return records.select("file", "offset", "length", F.when(F.size("digests") == 1, F.col("digests")[0]).otherwise(joined).alias("digest"))


def _parents(children: DataFrame, size: int) -> DataFrame:
    """One node for each ``size`` places, with the hash of its children in order."""
    joined = F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: F.concat_ws(":", c["place"], c["digest"])))
    return children.groupBy("file", F.expr(f"place div {size}").alias("place")).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Nodes ``(file, place, digest)`` by level: records, ranges of offsets, and up to the roots."""
    levels = [records.select("file", F.col("offset").alias("place"), "digest")]
    levels.append(_parents(levels[0], RANGE_BYTES))
    for _ in range(height):
        levels.append(materialize(_parents(levels[-1], FANOUT)))
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that only one of two replicas has: ``(replica, file, offset, length, digest)``.

    Both are ``(file, offset, length, digest)``, see :func:`read_warc`.  A damaged
    record shows once for each replica, a lost one for the replica that has it; of equal
    records, as many show as one replica has more than the other.  Records that only
    moved, because one before them changed its length, are not reported.  A file that
    one replica lacks is reported record by record.  A file with the same records in
    another order has one row, with ``order`` as its replica and nulls.
    """
    first, second = materialize(first), materialize(second)
    furthest = first.unionByName(second).agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0]
    height = 1
    while RANGE_BYTES * FANOUT**height <= furthest:
        height += 1
    trees = hash_tree(first, height), hash_tree(second, height)
    branch = None
    for level in range(height + 1, 0, -1):
        ours, theirs = (tree[level].withColumn("above", F.expr(f"place div {FANOUT}")) for tree in trees)
        if branch is not None:
            above = branch.withColumnRenamed("place", "above")
            ours, theirs = ours.join(above, ["file", "above"], "left_semi"), theirs.join(above, ["file", "above"], "left_semi")
        theirs = theirs.select("file", "place", F.col("digest").alias("other"))
        branch = materialize(ours.join(theirs, ["file", "place"], "full").where("not digest <=> other").select("file", "place"))
        changed = branch if level == height + 1 else changed

    copies = Window.partitionBy("file", "digest").orderBy("offset")

    def damaged(records: DataFrame) -> DataFrame:
        near = records.withColumn("place", F.expr(f"offset div {RANGE_BYTES}")).join(branch, ["file", "place"], "left_semi").drop("place")
        return near.withColumn("copy", F.row_number().over(copies))

    def alone(name: str, records: DataFrame, others: DataFrame) -> DataFrame:
        left = damaged(records).join(damaged(others), ["file", "digest", "copy"], "left_anti")
        return left.select(F.lit(name).alias("replica"), "file", "offset", "length", "digest")

    found = materialize(alone("first", first, second).unionByName(alone("second", second, first)))
    reordered = changed.select("file").distinct().join(found, "file", "left_anti").withColumn("replica", F.lit("order"))
    return found.unionByName(reordered, allowMissingColumns=True)
