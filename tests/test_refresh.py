"""Refreshing the bar table: only symbols with changed archives are unzipped,
symbols without usable months keep their earlier bars, and a rerun changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlewick.plans import history
from candlewick.schemas import BAR_SCHEMA, COUNT_SCHEMA
from candlewick.session import scratch_root
from candlewick.sources import storage
from candlewick.sources.storage import read_by_symbol
from candlewick.sources.tables import read_table
from tests.compare import assert_same

KEY = ["symbol", "timestamp"]


def _table(spark, root):
    return read_by_symbol(spark, history.HistoryTables(root).bars, BAR_SCHEMA).toPandas()


def test_refresh_keeps_symbols_without_usable_months(spark, small_dir):
    requests = read_table(spark, small_dir, "history_symbols")
    archives = read_table(spark, small_dir, "kline_archives")
    root = scratch_root(spark, "refresh-test")
    first = history.ingest_history(spark, requests, archives, root).toPandas()
    symbols = sorted(first["symbol"].unique())
    assert symbols, "the small tables hold at least one symbol with bars"
    gone = symbols[0]

    later = archives.filter(~F.col("path").contains(f"/{gone}/"))
    returned = history.refresh_history(spark, requests, later, root).toPandas()
    assert gone not in set(returned["symbol"])
    table = _table(spark, root)
    assert_same(table[table["symbol"] == gone], first[first["symbol"] == gone], KEY)
    assert_same(table[table["symbol"] != gone], returned, KEY)

    again = history.refresh_history(spark, requests, later, root).toPandas()
    assert_same(again, returned, KEY)
    assert_same(_table(spark, root), table, KEY)


def test_only_symbols_with_changed_archives_are_unzipped(spark, small_dir, monkeypatch):
    """One archive lands again. All other symbols' files are swapped for bytes that can't be read: nobody may look."""
    requests = read_table(spark, small_dir, "history_symbols")
    archives = read_table(spark, small_dir, "kline_archives")
    root = scratch_root(spark, "ledger-test")
    before = history.ingest_history(spark, requests, archives, root).toPandas()
    status = history.read_status(spark, history.HistoryTables(root)).filter("status = 'loaded'").toPandas()
    months = status.groupby("symbol").size()
    symbol = months[months > 1].index[0]
    gone, again = status[status["symbol"] == symbol]["path"].iloc[:2]

    # The second month's file now holds the first month's bars, and the first one's file is no ZIP any more.
    content = F.when(F.col("path") == gone, F.lit(b"error page")).when(
        F.col("path") == again, F.lit(bytes(archives.filter(F.col("path") == gone).first()["content"]))
    ).otherwise(F.col("content"))
    landed = F.when(F.col("path").isin(gone, again), F.timestamp_add("DAY", F.lit(99), "modification_time")).otherwise(F.col("modification_time"))
    later = archives.select("path", landed.alias("modification_time"), "length", content.alias("content"))
    full = history.ingest_history(spark, requests, later, scratch_root(spark, "ledger-full")).toPandas()

    unread = F.when(F.col("path").contains(f"/{symbol}/"), F.col("content")).otherwise(F.lit(b"not read"))
    later = later.withColumn("content", unread)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(storage, "_create", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        history.refresh_history(spark, requests, later, root)
    assert_same(_table(spark, root), before, KEY)

    assert_same(history.refresh_history(spark, requests, later, root).toPandas(), full, KEY)
    assert_same(_table(spark, root), full, KEY)
    runs = storage.current_version(spark, history.HistoryTables(root).bars)[1]
    history.refresh_history(spark, requests, later, root)
    assert storage.current_version(spark, history.HistoryTables(root).bars)[1] == runs
    assert sorted(len(run["current"]) for run in runs.values()) == sorted([1, before["symbol"].nunique() - 1])


def test_status_names_every_requested_month(spark, small_dir):
    requests = read_table(spark, small_dir, "history_symbols")
    root = scratch_root(spark, "status-test")
    history.ingest_history(spark, requests, read_table(spark, small_dir, "kline_archives"), root)
    status = history.read_status(spark, history.HistoryTables(root)).toPandas()
    n_requests = requests.select("symbol", "interval").distinct().count()
    assert len(status) == n_requests * 24
    assert set(status["status"]) <= {"loaded", "missing", "unreadable", "rejected"}
    counts = read_by_symbol(spark, history.HistoryTables(root).counts, COUNT_SCHEMA).toPandas()
    assert sorted(counts["symbol"]) == sorted(r["symbol"] for r in requests.select("symbol").distinct().collect())
