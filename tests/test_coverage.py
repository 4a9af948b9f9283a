"""Re-landed archives, gaps in bars, and bars continued by live candles."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

from candlewick.operators import coverage
from candlewick.operators.series import SeriesLayout
from candlewick.plans import live_history
from candlewick.plans import queries as q
from candlewick.schemas import BAR_SCHEMA
from candlewick.session import scratch_root
from candlewick.sources.archives_sql import ARCHIVE_FRESHNESS_SQL
from candlewick.streaming import live
from tests.compare import assert_same, duck

DAY = dt.datetime(2024, 1, 31, 23, 0)


def at(minutes: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def test_archive_freshness_equals_sql(spark, table_dir):
    con = duck(table_dir, ["history_symbols", "archive_landings"])
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(ARCHIVE_FRESHNESS_SQL).df()
    assert len(want)
    got = q.archive_freshness(spark, table_dir).toPandas()
    assert_same(got, want, ["symbol", "interval", "year", "month"])


def test_bar_gaps_count_missing_bars_and_unloaded_months(spark):
    bars = spark.createDataFrame(
        [("A", at(m)) for m in (0, 5, 15, 20, 29, 120)] + [("B", at(0))], "symbol string, timestamp timestamp_ntz"
    )
    months = [("A", 2024, 1, "loaded"), ("A", 2024, 2, "missing"), ("A", 2024, 3, "missing"), ("B", 2024, 1, "loaded")]
    status = spark.createDataFrame(months, "symbol string, year int, month int, status string")
    for width in (600_000, 30 * 86_400_000):
        rows = coverage.bar_gaps(bars, status, SeriesLayout(bucket_ms=width)).orderBy("last_before").collect()
        assert [tuple(r) for r in rows] == [("A", at(5), at(15), 1, 0), ("A", at(29), at(120), 17, 1)]


def frame(seq: int, symbol: str, minutes: int, close: str, **k) -> tuple:
    """A made-up closed candle message."""
    open_ms = int(at(minutes).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    candle = {"t": open_ms, "i": "5m", "x": True, "n": 3, **dict.fromkeys("ohlvV", "2.5"), "c": close, **k}
    return seq, at(minutes), json.dumps({"s": symbol, "k": candle})


def test_live_candles_continue_the_archive(spark):
    messages = spark.createDataFrame(
        [
            frame(1, "A", 0, "9"), frame(2, "A", 5, "10"), frame(3, "A", 5, "11"), frame(3, "A", 5, "11"),
            frame(4, "a", 10, "12"), frame(5, "A", 15, "13", i="1m"), frame(6, "A", 20, "14", x=False),
            frame(7, "A", 25, "15", t=10**13), frame(8, "B", 0, "16", n=2**40),
        ],
        "seq long, received_at timestamp_ntz, value string",
    )
    requests = spark.createDataFrame([("A", "5m"), ("A", "5m"), ("B", "5m")], "symbol string, interval string")
    archived = spark.createDataFrame([("A", at(0), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0)], BAR_SCHEMA)
    bars = live.live_bars(messages, requests)
    path = f"{scratch_root(spark, 'extended-test')}/bars"

    def rows(archive):
        found = live_history.extend_history(spark, archive, bars, path).orderBy("symbol", "timestamp").collect()
        return [(r["symbol"], r["timestamp"], r["close"], r["number_of_trades"], r["source"]) for r in found]

    assert rows(archived) == [("A", at(0), 1.0, 1, "archive"), ("A", at(5), 11.0, 3, "live"), ("B", at(0), 16.0, None, "live")]
    later = archived.union(spark.createDataFrame([("A", at(5), 2.0, 2.0, 2.0, 2.0, 2.0, 2, 2.0)], BAR_SCHEMA))
    assert rows(later)[1] == ("A", at(5), 2.0, 2, "archive")


def test_archived_part_is_the_bar_table(spark, odd_dir):
    got = q.extend_history_live(spark, odd_dir).toPandas()
    assert not got.duplicated(["symbol", "timestamp"]).any()
    bars = q.ingest_history(spark, odd_dir).toPandas()
    assert_same(got[got["source"] == "archive"].drop(columns="source"), bars, ["symbol", "timestamp"])
    assert set(got["symbol"]) <= set(pd.read_parquet(f"{odd_dir}/history_symbols.parquet")["symbol"])
