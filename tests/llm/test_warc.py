import gzip
import hashlib

from pyspark.sql import functions as F

from tablewright.llm import warc
from tablewright.llm.warc import audit_replicas, read_warc, warc_record, write_warc

# The pages and the damage done to them are made up for the tests.
PAGES = [(i, f"http://example.com/{i}", "<p>\r\n\r\n" + "é" * (i * 37 % 500)) for i in range(300)]
COLUMNS = "page_id int, url string, html string"


def archive(spark, folder, pages):
    rows = spark.createDataFrame(pages, COLUMNS).coalesce(1)
    parts = rows.repartitionByRange(3, "page_id").sortWithinPartitions("page_id")
    write_warc(parts.select(warc_record(F.col("url"), F.col("page_id"), F.col("html"), "2024-05-01T00:00:00Z")), folder)
    return read_warc(spark, folder, r"part-\d+")


def test_offsets_point_at_records(spark, tmp_path):
    records = archive(spark, f"{tmp_path}/a", [*PAGES, (900, None, None)]).collect()
    assert len(records) == len(PAGES) + 1
    files = {f.name[:10]: gzip.open(f).read() for f in (tmp_path / "a").glob("part-*")}
    for r in records:
        version, rest = files[r.file][r.offset :][:10], files[r.file][r.offset + 10 :]
        assert version == b"WARC/1.0\r\n" and hashlib.sha256(rest[: r.length]).hexdigest() == r.digest


def test_audit_finds_exactly_the_damage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)  # several levels over small files
    first = archive(spark, f"{tmp_path}/a", PAGES)
    assert audit_replicas(first, archive(spark, f"{tmp_path}/b", PAGES)).collect() == []
    changed = [(i, u, "x" if i == 40 else "?" + h[1:] if i == 250 else h) for i, u, h in PAGES]
    got = audit_replicas(first, archive(spark, f"{tmp_path}/c", changed)).collect()
    original = {r.digest for r in first.collect()}
    assert sorted(r.replica for r in got) == ["first", "first", "second", "second"]
    assert all((r.digest in original) == (r.replica == "first") for r in got)


def test_damage_that_text_hides(spark, tmp_path):
    """Bytes that are not UTF-8, copies of a record, its order, and payloads that look like records."""
    quoting = "<pre>\r\n\r\nWARC/1.0\r\nContent-Length: 2\r\n\r\nxy\r\n\r\nWARC/1.0\r\n</pre>"

    def record(payload: bytes) -> bytes:
        return b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)

    def replica(name, payloads):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_bytes(b"".join(map(record, payloads)))
        return read_warc(spark, f"{tmp_path}/{name}", r"part-\d+")

    payloads = [b"a\xff", b"same", quoting.encode(), b"same", b"end"]
    first = replica("first", payloads)
    assert first.count() == len(payloads)
    for name, other, report in (
        ("bytes", [b"a\xfe", *payloads[1:]], ["first", "second"]),
        ("copy", [*payloads[:3], b"end"], ["first"]),
        ("order", [*payloads[:2][::-1], *payloads[2:]], ["order"]),
        ("quoted", [*payloads[:2], quoting.replace("xy", "xz").encode(), *payloads[3:]], ["first", "second"]),
        ("equal", payloads, []),
    ):
        assert sorted(r.replica for r in audit_replicas(first, replica(name, other)).collect()) == report, name


def test_lost_files_and_empty_replicas(spark):
    schema = "file string, offset bigint, length bigint, digest string"
    one = spark.createDataFrame([("a", 0, 5, "x"), ("a", 9, 5, "y"), ("b", 0, 5, "x"), ("a", 20, 5, "x")], schema)
    none = one.limit(0)
    assert audit_replicas(none, none).collect() == []
    assert {r.replica for r in audit_replicas(one, none).collect()} == {"first"}
    assert [(r.file, r.replica) for r in audit_replicas(one, one.where("file = 'a'")).collect()] == [("b", "first")]
