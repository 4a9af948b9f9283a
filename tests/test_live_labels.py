"""Labels that follow the live feed: after every step they equal a full run over all bars."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.plans import history, live_labels
from candlewick.schemas import BAR_COLUMNS, BAR_SCHEMA, LABELLED_COLUMNS
from candlewick.session import scratch_root
from candlewick.sources.storage import current_version
from candlewick.sources.tables import read_table
from tests import brute
from tests.compare import assert_same
from tests.test_rules import HOURLY, _rows

KEY = ["symbol", "timestamp"]
EXTRA = ["source", "pending", "change"]


def test_appended_bars_equal_a_full_run(spark):
    """Made-up series, appended in steps of one bar up to several hundred."""
    frame = spark.createDataFrame(_rows(), BAR_SCHEMA)
    bars = frame.toPandas()
    bars["n"] = bars.groupby("symbol").cumcount()
    carry = spark.createDataFrame([], live_labels.CARRY_SCHEMA)
    table = pd.DataFrame(columns=[*LABELLED_COLUMNS, "pending"])
    for low, high in ((0, 5), (5, 130), (130, 131), (131, 400)):
        times = bars[(bars["n"] >= low) & (bars["n"] < high)].groupby("symbol")["timestamp"].agg(["min", "max"])
        new = frame.join(spark.createDataFrame(times.reset_index()).select("symbol", *[F.col(c).cast("timestamp_ntz") for c in ("min", "max")]), "symbol")
        new = new.filter("timestamp between min and max").select(*BAR_COLUMNS, F.lit("live").alias("source"))
        rows, carry = live_labels.continue_labels(new, carry, HOURLY)
        carry = carry.checkpoint()
        rows = rows.select(*LABELLED_COLUMNS, "pending").toPandas()
        table = pd.concat([table, rows]).drop_duplicates(KEY, keep="last") if len(table) else rows
        if high == 5:
            assert table.empty
            continue
        want = brute.labels(brute.features(bars[bars["n"] < high][BAR_COLUMNS])).rename(columns={"censored": "pending"})
        assert_same(table, want[[*LABELLED_COLUMNS, "pending"]], KEY, rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    """Archives of two symbols, and made-up live bars that continue one, fill a gap of the other, and begin a third."""
    requests = read_table(spark, small_dir, "history_symbols")
    archives = read_table(spark, small_dir, "kline_archives")
    bars = history.ingest_history(spark, requests, archives, scratch_root(spark, "inputs")).toPandas()
    a, b = bars["symbol"].value_counts().index[:2]
    requests = requests.filter(F.col("symbol").isin(a, b))
    bars = bars[bars["symbol"].isin([a, b])].sort_values(KEY)
    start = bars.groupby("symbol")["timestamp"].max()
    own = bars[bars["symbol"] == b]["timestamp"].reset_index(drop=True)
    gap = own[own.diff() > pd.Timedelta(minutes=5)]
    hole = gap.iloc[len(gap) // 2] - pd.Timedelta(minutes=5)
    made = [(a, start[a] + dt.timedelta(days=60, minutes=5 * i)) for i in range(40)]
    made += [("NEWUSDT", start[a] + dt.timedelta(minutes=5 * i)) for i in range(50)]
    made += [(b, hole)]
    rows = [(s, t, *[100 + (7 * i) % 13 / 4] * 4, 3.0 + i % 5, i, 1.0 + i % 3) for i, (s, t) in enumerate(made)]
    live = pd.DataFrame(rows, columns=BAR_COLUMNS)
    return requests, archives, bars, live, b


def test_growing_input_ends_in_the_table_of_one_run(spark, inputs):
    requests, archives, archived, live, filled = inputs
    def frame(rows):
        return spark.createDataFrame([(r[0], r[1].to_pydatetime(), *r[2:]) for r in rows.itertuples(index=False)], BAR_SCHEMA)

    def run(root, rows):
        return live_labels.update_labels(spark, requests, archives, frame(rows), root).toPandas()

    root = scratch_root(spark, "growing")
    n = live.groupby("symbol").cumcount()
    later = live["symbol"] != filled
    for step in (live[later & (n < 10)], live[later & (n < 30)], live[later], live):
        got = run(root, step)
        bars = pd.concat([archived.assign(source="archive"), step.assign(source="live")])
        want = brute.labels(brute.features(bars[BAR_COLUMNS])).rename(columns={"censored": "pending"})
        before = brute.labels(brute.features(archived)).set_index(KEY)["censored"]
        want = want.merge(bars[[*KEY, "source"]], on=KEY)
        known = [before.get((s, t)) for s, t in zip(want["symbol"], want["timestamp"])]
        want["change"] = ["new" if k is None else "settled" if k and not p else "kept" for k, p in zip(known, want["pending"])]
        assert_same(got, want[[*LABELLED_COLUMNS, *EXTRA]], KEY, rtol=1e-9, atol=1e-6)
    assert_same(run(scratch_root(spark, "at-once"), live), got, KEY, rtol=1e-9, atol=1e-9)

    labels = live_labels.LiveTables(root).labels
    version = current_version(spark, labels)
    assert_same(run(root, live), got, KEY)
    assert current_version(spark, labels) == version
