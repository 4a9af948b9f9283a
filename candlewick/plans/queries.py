"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding ``history_symbols``,
``kline_archives``, ``archive_landings``, ``kline_messages`` and ``watchlist`` as Parquet, and
returns a DataFrame. Jobs that write tables write them under a fresh folder
inside the session's shared checkpoint folder.

Reports on bars, features and labels also take ``written``, the folder that an
earlier :func:`history_to_labels` filled, and then read its tables instead of
ingesting the archives again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import coverage, evaluation
from candlewick.operators import folds as fold_ops
from candlewick.operators import indicators as ind
from candlewick.operators import ingest as ing
from candlewick.operators import labels as lab
from candlewick.operators import reports
from candlewick.plans import history, live_history, live_labels, pooled
from candlewick.schemas import BAR_SCHEMA, feature_schema
from candlewick.session import scratch_root
from candlewick.sources import archives as arc
from candlewick.sources.storage import BY_SYMBOL, current_version, read_by_symbol, saved, write_partitions
from candlewick.sources.tables import read_table
from candlewick.streaming import health, live

# The range of labels_in_range: the third quarter of 2024, UTC wall time.
RANGE_START = dt.datetime(2024, 7, 1)
RANGE_END = dt.datetime(2024, 10, 1)

# Replaying the landed messages table as a stream: seq ranges, one micro-batch
# each, and the least rows for which a range gets another file.
REPLAY_RANGES = 8
REPLAY_FILE_ROWS = 10_000


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_symbols")


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kline_archives")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kline_messages")


def _watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


# --- ingest, computed lazily in one plan ------------------------------------


def _scan(spark: SparkSession, folder: str):
    manifest = arc.archive_manifest(_requests(spark, folder))
    archives = _archives(spark, folder)
    wanted = arc.requested_archives(archives.select("path", "content"), manifest.select("path"))
    return manifest, archives, arc.scan_zipped_klines(wanted)


def _status(spark: SparkSession, folder: str):
    manifest, archives, scan = _scan(spark, folder)
    scan = saved(ing.parsed_scan(scan), "lines")
    return ing.archive_status(manifest, archives.select("path", "modification_time"), scan), scan


def _months(spark: SparkSession, folder: str) -> DataFrame:
    status, scan = _status(spark, folder)
    return ing.union_months(status, scan)


def _written(spark: SparkSession, root: str) -> history.HistoryTables:
    """The tables of an earlier run, which must have labelled something."""
    tables = history.HistoryTables(root)
    if not current_version(spark, tables.labels)[0]:
        raise ValueError(f"no labels were ever written under {root}; run history_to_labels there first")
    return tables


def _bars(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """Bars read back from a written table, so that later steps unzip nothing again."""
    return history.read_bars(spark, _written(spark, written)) if written else ingest_history(spark, folder)


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return arc.archive_manifest(_requests(spark, folder))


def scan_zipped_klines(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(spark, folder)[2]


def parse_kline_csv(spark: SparkSession, folder: str) -> DataFrame:
    return arc.parse_kline_csv(_scan(spark, folder)[2])


def archive_status(spark: SparkSession, folder: str) -> DataFrame:
    return _status(spark, folder)[0]


def union_months(spark: SparkSession, folder: str) -> DataFrame:
    return _months(spark, folder)


def duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ing.duplicate_bars(_months(spark, folder))


def bar_counts(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ing.bar_counts(_requests(spark, folder), _bars(spark, folder, written))


# --- ingest as a job that writes the bar table -------------------------------


def ingest_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the bar table under ``root``, by default a new folder."""
    root = root or scratch_root(spark, "history")
    return history.ingest_history(spark, _requests(spark, folder), _archives(spark, folder), root)


def refresh_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the bar table that an earlier run wrote under ``root``; without one, begin a new table."""
    root = root or scratch_root(spark, "history")
    return history.refresh_history(spark, _requests(spark, folder), _archives(spark, folder), root)


def archive_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Requested archives that landed again after their month."""
    return coverage.archive_freshness(archive_manifest(spark, folder), read_table(spark, folder, "archive_landings"))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each symbol's bars, and whether unusable archives explain them."""
    root = scratch_root(spark, "history")
    bars = ingest_history(spark, folder, root)
    return coverage.bar_gaps(bars, history.read_status(spark, history.HistoryTables(root)))


def _extended(spark: SparkSession, folder: str, archived: DataFrame) -> DataFrame:
    live_part = live.live_bars(_messages(spark, folder), _requests(spark, folder))
    return live_history.extend_history(spark, archived, live_part, scratch_root(spark, "extended-bars"))


def extend_history_live(spark: SparkSession, folder: str) -> DataFrame:
    """Archived bars continued by the closed live candles, written as one table."""
    return _extended(spark, folder, ingest_history(spark, folder))


def update_labels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Labels brought up to date with the live bars. ``root`` is the folder of an earlier run, if any."""
    live_part = live.live_bars(_messages(spark, folder), _requests(spark, folder))
    root = root or scratch_root(spark, "live-labels")
    return live_labels.update_labels(spark, _requests(spark, folder), _archives(spark, folder), live_part, root)


# --- indicators on every bar ----------------------------------------------------


def cumulative_volume_delta(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ind.cumulative_volume_delta(_bars(spark, folder, written))


def ema(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ind.ema(_bars(spark, folder, written))


def ema_distance(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ind.ema_distance_table(_bars(spark, folder, written))


def rsi(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ind.rsi_table(_bars(spark, folder, written))


def atr(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return ind.atr_table(_bars(spark, folder, written))


# --- feature and labelled tables, written stage by stage ------------------------


def _feature_job(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    if written:
        return history.read_features(spark, _written(spark, written))
    root = scratch_root(spark, "history")
    history.ingest_history(spark, _requests(spark, folder), _archives(spark, folder), root)
    return history.build_features(spark, history.HistoryTables(root))


def _label_job(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return history.read_labels(spark, _written(spark, written)) if written else history_to_labels(spark, folder)


def history_to_labels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the bar, feature and labelled tables under ``root``, by default a new folder."""
    root = root or scratch_root(spark, "history")
    return history.history_to_labels(spark, _requests(spark, folder), _archives(spark, folder), root)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_job(spark, folder)


def triple_barrier_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _label_job(spark, folder)


def latest_indicators(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return reports.latest_indicators(_feature_job(spark, folder, written))


def dynamic_horizon(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return lab.dynamic_horizon_table(_feature_job(spark, folder, written))


def barrier_levels(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return lab.barrier_levels_table(_feature_job(spark, folder, written))


def barrier_outcomes(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return lab.barrier_outcomes(_feature_job(spark, folder, written))


def label_uniqueness(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """Training weights: how little each label overlaps its neighbours."""
    return lab.label_uniqueness(lab.barrier_outcomes(_feature_job(spark, folder, written)))


def horizon_label_counts(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return reports.horizon_label_counts(lab.barrier_outcomes(_feature_job(spark, folder, written)))


def label_counts(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return reports.label_counts(_label_job(spark, folder, written))


def label_tail(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return reports.label_tail(_label_job(spark, folder, written))


def labels_in_range(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return reports.labels_in_range(_label_job(spark, folder, written), RANGE_START, RANGE_END)


# --- walk-forward folds ---------------------------------------------------------------


def walk_forward_folds(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return fold_ops.walk_forward_folds(_label_job(spark, folder, written))


def training_rows(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return fold_ops.training_rows(_label_job(spark, folder, written))


def fold_class_balance(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    return fold_ops.fold_class_balance(fold_ops.training_rows(_label_job(spark, folder, written)))


# --- live feed ---------------------------------------------------------------------------


def stream_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    return live.stream_subscribe(_messages(spark, folder), _watchlist(spark, folder))


def parse_kline_json(spark: SparkSession, folder: str) -> DataFrame:
    return live.parse_kline_json(_messages(spark, folder))


def closed_candles(spark: SparkSession, folder: str) -> DataFrame:
    return live.closed_candles(_messages(spark, folder))


def latest_candle(spark: SparkSession, folder: str) -> DataFrame:
    return live.latest_candle(live.closed_candles(_messages(spark, folder), dedupe=False))


def watchlist_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    messages = _messages(spark, folder)
    return live.watchlist_snapshot(_watchlist(spark, folder), live.latest_candle(live.closed_candles(messages, dedupe=False)))


def _replayed(messages: DataFrame, root: str) -> DataFrame:
    """The landed messages as a file stream in seq order, one seq range per micro-batch."""
    spark = messages.sparkSession
    files = max(1, min(spark.sparkContext.defaultParallelism, messages.count() // (REPLAY_RANGES * REPLAY_FILE_ROWS)))
    live.land_in_seq_order(messages, f"{root}/landed", REPLAY_RANGES, files)
    return live.message_stream(spark, f"{root}/landed", messages.schema, files)


def live_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Lost and late candles per watched symbol and hour, after the whole stream."""
    root, watchlist = scratch_root(spark, "feed"), _watchlist(spark, folder)
    health.start_feed_watch(_replayed(_messages(spark, folder), root), watchlist, f"{root}/candles", f"{root}/checkpoint").awaitTermination()
    return health.read_feed_health(spark, f"{root}/candles", watchlist)


def live_candle_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed messages in seq order as a file stream, one seq range
    per micro-batch, and return the snapshot after the last batch."""
    root = scratch_root(spark, "live")
    stream = _replayed(_messages(spark, folder), root)
    query = live.start_live_snapshot(
        spark, stream, _watchlist(spark, folder), f"{root}/snapshot", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return live.read_snapshot(spark, f"{root}/snapshot")


# --- classifiers ---------------------------------------------------------------------


def pooled_model_validation(
    spark: SparkSession, folder: str, root: str | None = None, written: str | None = None
) -> DataFrame:
    """Accuracy of one model for all symbols, on folds of calendar months. The last model is kept under ``root``."""
    training = fold_ops.month_training_rows(_label_job(spark, folder, written))
    return pooled.run_pooled(spark, training, root or scratch_root(spark, "pooled"))


def fold_feature_drift(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """How far each model feature moves between a fold's training and test rows."""
    return evaluation.feature_drift(training_rows(spark, folder, written))
