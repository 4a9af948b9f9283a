"""What is written per symbol, and which archive errors are a bad archive's."""

from __future__ import annotations

import io
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import ingest
from candlewick.session import scratch_root
from candlewick.sources import archives, storage
from candlewick.sources.storage import read_by_symbol, write_by_symbol

SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())])


def test_a_symbol_gets_few_files(spark):
    rows = spark.range(4000, numPartitions=16).select(
        F.concat(F.lit("S"), F.col("id") % 3).alias("symbol"),
        F.timestamp_seconds(F.lit(1_690_000_000) + F.col("id") * 7200).alias("timestamp"),
    )
    path = scratch_root(spark, "files")
    write_by_symbol(rows, path, ["symbol", "timestamp"])
    files = list(Path(path.removeprefix("file:")).glob("data/run=*/symbol=*/*.parquet"))
    assert 3 <= len(files) <= 6
    assert read_by_symbol(spark, path, SCHEMA).count() == 4000


def counts(spark, path):
    return {r["symbol"]: r["count"] for r in read_by_symbol(spark, path, SCHEMA).groupBy("symbol").count().collect()}


def test_readers_see_all_of_a_write_or_nothing(spark, monkeypatch):
    def rows(**numbers):
        made = [(symbol, i) for symbol, n in numbers.items() for i in range(n)]
        return spark.createDataFrame(made, "symbol string, i int").selectExpr("symbol", "timestamp_seconds(i)::timestamp_ntz timestamp")

    path, columns = scratch_root(spark, "versions"), ["symbol", "timestamp"]
    assert counts(spark, path) == {}
    write_by_symbol(rows(A=3, B=4), path, columns)
    write_by_symbol(rows(B=1, C=2), path, columns)
    assert counts(spark, path) == {"A": 3, "B": 1, "C": 2}

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(storage, "_create", stopped)
        write_by_symbol(rows(A=9, C=9), path, columns)
    assert counts(spark, path) == {"A": 3, "B": 1, "C": 2}
    write_by_symbol(rows(A=9, C=9), path, columns)
    assert counts(spark, path) == {"A": 9, "B": 1, "C": 9}


def test_a_version_is_never_replaced(spark):
    path = scratch_root(spark, "pointer") + "/versions/000000000001.json"
    storage.hadoop_path(spark, path)[0].mkdirs(storage.hadoop_path(spark, path)[1].getParent())
    assert storage._create(spark, path, "{}") and not storage._create(spark, path, '{"other": {}}')
    assert storage.current_version(spark, path.rsplit("/", 2)[0]) == (1, {})


def zipped(text: bytes, **options) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("bars.csv", text, **options)
    return out.getvalue()


def test_damaged_archives_are_unreadable_and_stop_nothing(spark):
    """Archives are damaged on purpose: random bytes changed, cut short, or marked as encrypted."""
    chance, whole = random.Random(4), zipped(b"1,2,3\r\n4,5,6\n" * 50)
    encrypted = bytearray(whole)
    for header, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        encrypted[whole.index(header) + flags] |= 1
    files = {"whole": whole, "encrypted": bytes(encrypted), "empty": b""}
    for i in range(3000):
        damaged = bytearray(whole)
        for _ in range(chance.choice([1, 2, 8])):
            damaged[chance.randrange(len(damaged))] = chance.randrange(256)
        files[f"damaged{i}"] = bytes(damaged[: chance.choice([len(damaged), chance.randrange(len(damaged))])])
    rows = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    found = archives.scan_zipped_klines(rows).groupBy("path").agg(F.min("line_no").alias("first"), F.count("line").alias("n"))
    found = {r["path"]: (r["first"], r["n"]) for r in found.collect()}
    assert found["whole"] == (1, 100) and found["encrypted"] == found["empty"] == (0, 0)
    assert sum(first == 0 for first, _ in found.values()) > 2000


def test_archives_of_one_file_are_unzipped_by_many_tasks(spark):
    """No task, and so no Python worker, gets a whole table of archives. The archives are made up."""
    content = bytearray(zipped(b"1,2,3\n" * 10))
    rows = spark.createDataFrame([(f"{i}.zip", content) for i in range(800)], "path string, content binary").coalesce(1)
    lines = archives.scan_zipped_klines(rows).withColumn("task", F.spark_partition_id())
    found = lines.groupBy("task").agg(F.count_distinct("path").alias("n")).toPandas()["n"]
    assert found.sum() == 800 and found.max() <= 4 * archives.ARCHIVES_PER_TASK


def test_lines_are_taken_piece_by_piece():
    big = zipped(b"".join(b"%d,\xff\r\n" % i for i in range(200_000)) + b"last\rone")
    lines = archives._first_member_lines(big)
    assert next(lines) == "0,\ufffd" and next(lines) == "1,\ufffd"
    assert [*lines][-2:] == ["199999,\ufffd", "last\rone"]
    assert [*archives._first_member_lines(zipped(b""))] == []


def test_lack_of_memory_is_not_a_bad_archive(monkeypatch):
    def no_memory(*args, **kwargs):
        raise MemoryError

    assert not archives._is_readable(b"not a zip")
    monkeypatch.setattr(zipfile, "ZipFile", no_memory)
    with pytest.raises(MemoryError):
        archives._is_readable(b"any")


def test_lines_parsed_beforehand_give_the_same_status(spark):
    """Made-up lines: a usable archive, one with a damaged line, and one that is no ZIP file."""
    good = "1704067200000,1.5,2,1,1.75,10,1704067499999,15,7,4,6,0"
    lines = [("a", 1, good), ("a", 2, good), ("b", 1, good), ("b", 2, "x,1"), ("c", 0, None)]
    scan = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    parsed = ingest.parsed_scan(scan)
    assert "line" not in parsed.columns and ingest.parsed_scan(parsed) is parsed
    for lines in (scan, parsed):
        found = ingest.line_summary(lines).orderBy("path").collect()
        assert [(r.path, r.unreadable, r.n_lines, r.any_bad) for r in found] == [
            ("a", False, 2, False), ("b", False, 2, True), ("c", True, 0, False)
        ]
