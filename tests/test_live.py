"""Live-feed operators against their DuckDB statements, and the snapshot
stream across a stop and restart."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.plans import queries as q
from candlewick.session import scratch_root
from candlewick.sources import archives_sql
from candlewick.sources.storage import current_version
from candlewick.sources.tables import read_table
from candlewick.streaming import health, live, live_sql
from tests.compare import assert_same, duck

LIVE_TABLES = ["kline_messages", "watchlist"]


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("stream_subscribe", live_sql.STREAM_SUBSCRIBE_SQL, ["seq"]),
        ("parse_kline_json", live_sql.PARSE_KLINE_JSON_SQL, ["seq"]),
        ("closed_candles", live_sql.CLOSED_CANDLES_SQL, ["seq"]),
        ("latest_candle", live_sql.LATEST_CANDLE_SQL, ["symbol"]),
        ("watchlist_snapshot", live_sql.WATCHLIST_SNAPSHOT_SQL, ["symbol"]),
    ],
)
def test_live_operator_matches_sql(spark, table_dir, name, sql, key):
    got = getattr(q, name)(spark, table_dir).toPandas()
    want = duck(table_dir, LIVE_TABLES).execute(sql).df()
    assert_same(got, want, key, rtol=0)


def test_archive_manifest_matches_sql(spark, table_dir):
    got = q.archive_manifest(spark, table_dir).toPandas()
    want = duck(table_dir, ["history_symbols"]).execute(archives_sql.ARCHIVE_MANIFEST_SQL).df()
    assert_same(got, want, ["symbol", "interval", "year", "month"])


def test_snapshot_stream_matches_sql(spark, table_dir):
    got = q.live_candle_snapshot(spark, table_dir).toPandas()
    want = duck(table_dir, LIVE_TABLES).execute(live_sql.LIVE_CANDLE_SNAPSHOT_SQL).df()
    assert_same(got, want, ["symbol"], rtol=0)


def test_snapshot_survives_a_restart(spark, odd_dir):
    """Stop after two micro-batches, restart from the checkpoint, and end with
    the snapshot of one uninterrupted run."""
    root = scratch_root(spark, "live-restart")
    messages = read_table(spark, odd_dir, "kline_messages")
    watchlist = read_table(spark, odd_dir, "watchlist")
    live.land_in_seq_order(messages, f"{root}/landed", 6)

    def run(sink: str, checkpoint: str, trigger: dict, batches: int | None = None):
        stream = live.message_stream(spark, f"{root}/landed", messages.schema, 1)
        query = live.start_live_snapshot(spark, stream, watchlist, sink, checkpoint, trigger)
        if batches is None:
            query.awaitTermination()
            return
        while query.lastProgress is None or query.lastProgress["batchId"] < batches - 1:
            query.awaitTermination(0.5)
        query.stop()

    run(f"{root}/a", f"{root}/a-ck", {"processingTime": "0 seconds"}, batches=2)
    partial = live.read_snapshot(spark, f"{root}/a").filter("close is not null").count()
    run(f"{root}/a", f"{root}/a-ck", {"availableNow": True})
    run(f"{root}/b", f"{root}/b-ck", {"availableNow": True})
    restarted = live.read_snapshot(spark, f"{root}/a").toPandas()
    whole = live.read_snapshot(spark, f"{root}/b").toPandas()
    assert partial > 0
    assert_same(restarted, whole, ["symbol"], rtol=0)
    want = duck(odd_dir, LIVE_TABLES).execute(live_sql.LIVE_CANDLE_SNAPSHOT_SQL).df()
    assert_same(whole, want, ["symbol"], rtol=0)


def test_subscription_as_a_stream_gives_the_same_rows(spark, small_dir):
    root = scratch_root(spark, "live-subscribe")
    messages = read_table(spark, small_dir, "kline_messages")
    live.land_in_seq_order(messages, f"{root}/landed", 3)
    stream = live.message_stream(spark, f"{root}/landed", messages.schema, 1)
    selected = live.stream_subscribe(stream, read_table(spark, small_dir, "watchlist"))
    query = (
        selected.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = live.distinct_frames(spark.read.parquet(f"{root}/out")).toPandas()
    want = q.stream_subscribe(spark, small_dir).toPandas()
    assert_same(got, want, ["seq"], rtol=0)


def test_late_frames_reach_the_stream(spark):
    """Made-up frames: the second file holds one received an hour earlier and a repeated seq."""
    root = scratch_root(spark, "live-late")
    frame = '{"s":"AAUSDT","k":{}}'
    files = [[(10, "2025-03-03 12:00:00")], [(2, "2025-03-03 11:00:00"), (10, "2025-03-03 12:00:00")], [(11, "2025-03-03 12:01:00")]]
    for rows in files:
        landed = spark.createDataFrame([(seq, at, frame) for seq, at in rows], "seq long, at string, value string")
        landed.selectExpr("seq", "cast(at as timestamp) received_at", "value").coalesce(1).write.mode("append").parquet(f"{root}/landed")
    watchlist = spark.createDataFrame([("aausdt",)], "symbol string")
    landed = spark.read.parquet(f"{root}/landed")
    selected = live.stream_subscribe(live.message_stream(spark, f"{root}/landed", landed.schema, 1), watchlist)
    writer = selected.writeStream.option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck")
    writer.trigger(availableNow=True).start().awaitTermination()
    got = live.distinct_frames(spark.read.parquet(f"{root}/out"))
    assert sorted(r["seq"] for r in got.collect()) == [2, 10, 11]
    assert sorted(map(str, got.collect())) == sorted(map(str, live.stream_subscribe(landed, watchlist).collect()))


def candle(seq: int, symbol: str, open_ms: int = 1_741_000_000_000, close: str = "1.5") -> tuple[int, str]:
    """A made-up frame of a closed candle."""
    return seq, f'{{"s":"{symbol}","k":{{"t":{open_ms},"x":true,"c":"{close}","h":"2","l":"1","o":"1","v":"3","V":"2"}}}}'


def test_a_batch_writes_changed_symbols_only(spark):
    """The second file repeats one symbol's candle and holds an older one of another; only C changes."""
    root = scratch_root(spark, "live-changes")
    files = [[candle(10, "A"), candle(11, "B"), candle(12, "C")], [candle(10, "A"), candle(5, "B", close="9"), candle(13, "C", close="4")], [candle(14, "A")]]
    for rows in files:
        landed = spark.createDataFrame(rows, "seq long, value string").selectExpr("seq", "timestamp'2025-03-03' received_at", "value")
        landed.coalesce(1).write.mode("append").parquet(f"{root}/landed")
    watchlist = spark.createDataFrame([("a",), ("b",), ("c",), ("quiet",)], "symbol string")

    def run(sink: str, **options) -> dict:
        stream = live.message_stream(spark, f"{root}/landed", landed.schema, 1)
        live.start_live_snapshot(spark, stream, watchlist, f"{root}/{sink}", f"{root}/{sink}-ck", **options).awaitTermination()
        return {r["symbol"]: r["close"] for r in live.read_snapshot(spark, f"{root}/{sink}").collect()}

    snapshot = run("plain")
    assert snapshot == {"A": 1.5, "B": 1.5, "C": 4.0, "QUIET": None}
    changes = spark.read.parquet(f"{root}/plain/data").groupBy("batch").agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
    assert {r["batch"]: r["symbols"] for r in changes.collect()} == {-1: ["A", "B", "C", "QUIET"], 0: ["A", "B", "C"], 1: ["C"], 2: ["A"]}
    assert run("compacted", compact_after=1) == snapshot
    assert len(current_version(spark, f"{root}/compacted")[1]) == 1


def test_an_impossible_candle_time_stops_nothing(spark):
    """Made-up frames, one with a time no clock can show."""
    frames = spark.createDataFrame([candle(1, "A"), candle(2, "B", 4 * 10**18)], "seq long, value string")
    got = {r["symbol"]: r for r in live.closed_candles(frames).collect()}
    assert got["B"]["open_time"] is None and got["B"]["close"] == 1.5 and got["A"]["open_time"].year == 2025


def test_symbols_are_compared_in_lower_case(spark):
    frames = spark.createDataFrame([candle(1, "SS1"), candle(2, "aA")], "seq long, value string").withColumn("received_at", F.lit(None))
    watchlist = spark.createDataFrame([("ß1",), ("Aa",)], "symbol string")
    assert [r["seq"] for r in live.stream_subscribe(frames, watchlist).collect()] == [2]


def slow_health(messages: pd.DataFrame, watchlist: pd.DataFrame) -> pd.DataFrame:
    """Hours of watched symbols, frame by frame."""
    watched = {s.upper() for s in watchlist["symbol"]}
    first: dict[tuple[str, int], pd.Timestamp] = {}
    for at, text in zip(messages["received_at"], messages["value"]):
        try:
            frame = json.loads(text)
            k, symbol = frame["k"], frame["s"]
            numbers = [float(k[c]) for c in "chlovV" if isinstance(k[c], str)]
        except (TypeError, ValueError, KeyError):
            continue
        t = k.get("t")
        if k.get("x") is True and len(numbers) == 6 and k.get("i") == "5m" and isinstance(t, int) and t % 300_000 == 0 and 0 <= t < 10**13:
            if symbol.upper() in watched:
                key = (symbol.upper(), t)
                first[key] = min(first.get(key, at), at)
    due = pd.Series(sorted({t for _, t in first})).groupby(lambda i: sorted({t for _, t in first})[i] // 3_600_000).size()
    rows = []
    for symbol in watched:
        for hour, n in due.items():
            delays = [(at.tz_localize(None) - pd.Timestamp(t + 300_000, unit="ms")).total_seconds() for (s, t), at in first.items() if s == symbol and t // 3_600_000 == hour]
            rows.append((symbol, pd.Timestamp(hour * 3_600_000, unit="ms"), n, len(delays), n - len(delays), max(delays, default=None)))
    return pd.DataFrame(rows, columns=["symbol", "hour", "n_due", "n_received", "n_missing", "max_delay_seconds"])


def test_feed_health_across_a_restart(spark, table_dir):
    want = slow_health(*(pd.read_parquet(f"{table_dir}/{name}.parquet") for name in LIVE_TABLES))
    assert_same(q.live_feed_health(spark, table_dir).toPandas(), want, ["symbol", "hour"])

    root, (messages, watchlist) = scratch_root(spark, "health"), (read_table(spark, table_dir, name) for name in LIVE_TABLES)
    live.land_in_seq_order(messages.filter("seq % 3 = 0"), f"{root}/landed", 2)
    for later in ("seq % 3 = 1", "seq % 3 = 2"):
        stream = live.message_stream(spark, f"{root}/landed", messages.schema, 1)
        health.start_feed_watch(stream, watchlist, f"{root}/candles", f"{root}/checkpoint").awaitTermination()
        live.land_in_seq_order(messages.filter(later), f"{root}/landed", 1)
    stream = live.message_stream(spark, f"{root}/landed", messages.schema, 1)
    health.start_feed_watch(stream, watchlist, f"{root}/candles", f"{root}/checkpoint").awaitTermination()
    assert_same(health.read_feed_health(spark, f"{root}/candles", watchlist).toPandas(), want, ["symbol", "hour"])


def test_a_replay_has_one_batch_per_range_however_the_table_is_stored(spark, small_dir):
    """Many files in no order, and many shuffle partitions, add neither micro-batches nor state stores."""
    folder, root = scratch_root(spark, "scattered"), scratch_root(spark, "scattered-feed")
    read_table(spark, small_dir, "kline_messages").repartition(24).write.parquet(f"{folder}/kline_messages.parquet")
    watchlist = read_table(spark, small_dir, "watchlist")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = q._replayed(read_table(spark, folder, "kline_messages"), root)
        query = health.start_feed_watch(stream, watchlist, f"{root}/candles", f"{root}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    batches = [progress for progress in query.recentProgress if progress["numInputRows"]]
    assert len(batches) == q.REPLAY_RANGES
    assert batches[-1]["stateOperators"][0]["numShufflePartitions"] <= spark.sparkContext.defaultParallelism
    got = health.read_feed_health(spark, f"{root}/candles", watchlist).toPandas()
    assert_same(got, q.live_feed_health(spark, small_dir).toPandas(), ["symbol", "hour"], rtol=0)
