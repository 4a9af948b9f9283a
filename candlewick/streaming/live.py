"""Live kline messages: subscription filter, decoding, closed candles, and the
latest closed candle per symbol.

Messages are landed frames ``(seq, received_at, value)``; ``seq`` is the
arrival order and rows with equal ``seq`` are copies. Every function here
works on batch and streaming DataFrames alike, except the snapshot job at the
end, which runs a checkpointed streaming query.

JSON is decoded to VARIANT, so keys are case-sensitive (``k.v`` is volume and
``k.V`` taker-buy volume) and JSON types can be checked: ``s`` must be a JSON
string, ``k`` an object, ``k.x`` a JSON boolean, and the price fields text
holding a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from candlewick.functions.columns import DECIMAL_PATTERN, epoch_ms_to_timestamp
from candlewick.operators.joins import join_small
from candlewick.schemas import BAR_COLUMNS, LIVE_FIELDS
from candlewick.sources.archives import MAX_EPOCH_MS
from candlewick.sources.storage import current_version, read_by_symbol, write_partitions

# Message key of each live field: close, high, low, open, volume, taker-buy volume.
LIVE_KEYS = {"close": "c", "high": "h", "low": "l", "open": "o", "vol": "v", "tbb": "V"}


# Micro-batches after which the snapshot's changes are put together again.
COMPACT_AFTER = 50

# The snapshot is kept as changes: those of a micro-batch replace only themselves, a compacted one replaces all.
CHANGE_PARTS = ("log", "batch")
CHANGE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("seq", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in LIVE_FIELDS]
)


def _json(value: str = "value") -> Column:
    return F.try_parse_json(F.col(value))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_object(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def _text_number(v: Column, path: str) -> Column:
    """A field that is JSON text holding a decimal number, as a double; else null."""
    text = F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _long_field(v: Column, path: str) -> Column:
    """A JSON integer field as BIGINT; null when absent or of another type."""
    return F.when(_type_of(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def distinct_frames(messages: DataFrame) -> DataFrame:
    """One row per seq. A stream passes through unchanged, so no frame is lost
    however late it lands and no state grows; apply this again where the
    stream's output is read, since copies of a seq are equal."""
    return messages if messages.isStreaming else messages.dropDuplicates(["seq"])


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct watchlist symbols, upper-cased and not trimmed."""
    return watchlist.select(F.upper("symbol").alias("symbol")).distinct()


def stream_subscribe(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Frames whose JSON holds a string ``s`` equal to a watched symbol, ignoring case."""
    v = _json()
    tagged = messages.withColumn(
        "_s", F.when(_type_of(v, "$.s") == "STRING", F.lower(F.try_variant_get(v, "$.s", "string")))
    )
    watched = watchlist.select(F.lower("symbol").alias("_s")).distinct()
    selected = join_small(tagged.filter(F.col("_s").isNotNull()), watched, "_s", "left_semi")
    return distinct_frames(selected.select("seq", "received_at", "value"))


def parse_kline_json(messages: DataFrame) -> DataFrame:
    """Typed kline event fields of every frame that is a JSON object holding an object ``k``."""
    v = _json()
    frames = distinct_frames(messages).withColumn("_v", v)
    v = F.col("_v")
    kline = frames.filter(_is_object(v, "$") & _is_object(v, "$.k"))
    return kline.select(
        "seq",
        F.when(_type_of(v, "$.s") == "STRING", F.try_variant_get(v, "$.s", "string")).alias("symbol"),
        _long_field(v, "$.E").alias("event_time"),
        _long_field(v, "$.k.t").alias("open_time"),
        _long_field(v, "$.k.T").alias("close_time"),
        F.when(_type_of(v, "$.k.i") == "STRING", F.try_variant_get(v, "$.k.i", "string")).alias("interval"),
        F.when(_type_of(v, "$.k.x") == "BOOLEAN", F.try_variant_get(v, "$.k.x", "boolean")).alias("is_closed"),
        _text_number(v, "$.k.o").alias("open"),
        _text_number(v, "$.k.c").alias("close"),
        _text_number(v, "$.k.h").alias("high"),
        _text_number(v, "$.k.l").alias("low"),
        _text_number(v, "$.k.v").alias("volume"),
        _text_number(v, "$.k.V").alias("taker_buy_volume"),
        _text_number(v, "$.k.q").alias("quote_volume"),
        _long_field(v, "$.k.n").alias("trades"),
    )


def _closed_frames(messages: DataFrame, **extra: Column) -> DataFrame:
    """Frames of closed candles, with the columns ``extra`` made from the decoded message ``_v``."""
    frames = messages.withColumn("_v", _json())
    v = F.col("_v")
    fields = {name: _text_number(v, f"$.k.{key}") for name, key in LIVE_KEYS.items()}
    closed = frames.select(
        "seq",
        F.when(_type_of(v, "$.s") == "STRING", F.try_variant_get(v, "$.s", "string")).alias("symbol"),
        epoch_ms_to_timestamp(_long_field(v, "$.k.t")).alias("open_time"),
        (_is_object(v, "$") & _is_object(v, "$.k")
         & (_type_of(v, "$.k.x") == "BOOLEAN")
         & F.coalesce(F.try_variant_get(v, "$.k.x", "boolean"), F.lit(False))).alias("_closed"),
        *[fields[name].alias(name) for name in LIVE_FIELDS],
        *[column.alias(name) for name, column in extra.items()],
    )
    ok = F.col("_closed") & F.col("symbol").isNotNull()
    for name in LIVE_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return closed.filter(ok).drop("_closed")


def closed_candles(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Closed-candle frames of every symbol with the six live fields as doubles.

    A frame counts when it is a JSON object with a string ``s``, an object
    ``k`` whose ``x`` is true, and all six fields text parsing as numbers.
    ``dedupe=False`` keeps copies of a seq, for consumers such as
    :func:`latest_candle` that give the same result with or without them.
    """
    kept = _closed_frames(messages)
    return distinct_frames(kept) if dedupe else kept


def candle_frames(messages: DataFrame) -> DataFrame:
    """:func:`closed_candles` with copies, and with ``interval``, ``open_ms``, ``number_of_trades`` and ``received_at``."""
    v = F.col("_v")
    return _closed_frames(
        messages,
        interval=F.when(_type_of(v, "$.k.i") == "STRING", F.try_variant_get(v, "$.k.i", "string")),
        open_ms=_long_field(v, "$.k.t"),
        number_of_trades=_long_field(v, "$.k.n").try_cast("int"),
        received_at=F.col("received_at"),
    )


def live_bars(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Closed candles of the requested (symbol, interval) pairs as bars, one per
    symbol and time: the one received last. Case matters, and a candle whose
    open time isn't in epoch milliseconds is left out."""
    frames = candle_frames(messages).filter(F.col("open_ms") < MAX_EPOCH_MS)
    wanted = join_small(frames, requests.select("symbol", "interval").distinct(), ["symbol", "interval"], "left_semi")
    values = wanted.select(
        "seq", "symbol", F.col("open_time").alias("timestamp"),
        *[F.col(c).cast("float").alias(c) for c in ("open", "high", "low", "close")],
        F.col("vol").cast("float").alias("volume"), "number_of_trades", F.col("tbb").cast("float").alias("taker_buy_base"),
    )
    latest = values.groupBy("symbol", "timestamp").agg(F.max_by(F.struct(*BAR_COLUMNS[2:]), "seq").alias("_b"))
    return latest.select("symbol", "timestamp", "_b.*")


def latest_candle(candles: DataFrame) -> DataFrame:
    """Per symbol, the closed candle with the highest seq (arrival order wins
    over candle time). Partial aggregation keeps one candidate per symbol and
    task, so a busy symbol costs no more than a quiet one after the map side."""
    row = F.struct("seq", "open_time", *LIVE_FIELDS)
    latest = candles.groupBy("symbol").agg(F.max_by(row, "seq").alias("_c"))
    return latest.select(
        "symbol",
        F.col("_c.seq").alias("seq"),
        F.col("_c.open_time").alias("open_time"),
        *[F.col(f"_c.{name}").alias(name) for name in LIVE_FIELDS],
    )


def watchlist_snapshot(watchlist: DataFrame, latest: DataFrame) -> DataFrame:
    """Every upper-cased watched symbol with its latest closed candle (nulls
    until the first one), plus any unwatched symbol that has one."""
    watched = watched_symbols(watchlist)
    fields = latest.select("symbol", *LIVE_FIELDS)
    return watched.join(fields, "symbol", "full_outer").select("symbol", *LIVE_FIELDS)


def _counting_frames(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Closed candles of watched symbols (case ignored); ``s`` kept as sent."""
    candles = closed_candles(messages, dedupe=False).withColumn("_u", F.upper("symbol"))
    watched = watched_symbols(watchlist).withColumnRenamed("symbol", "_u")
    return join_small(candles, watched, "_u", "left_semi").drop("_u")


def _latest_changes(spark: SparkSession, sink_path: str) -> DataFrame:
    """The last recorded candle of every symbol in the snapshot."""
    changes = read_by_symbol(spark, sink_path, CHANGE_SCHEMA)
    row = F.struct("seq", *LIVE_FIELDS)
    latest = changes.groupBy("symbol").agg(F.max_by(row, F.coalesce("seq", F.lit(-1))).alias("_c"))
    return latest.select("symbol", "_c.*")


def _record(changes: DataFrame, sink_path: str, batch: int, compact: bool = False) -> None:
    rows = changes.select(*CHANGE_SCHEMA.fieldNames(), F.lit("changes").alias("log"), F.lit(batch).alias("batch"))
    write_partitions(rows.repartition(1), sink_path, CHANGE_PARTS, whole_symbols=compact)


def start_stateful(spark: SparkSession, writer: DataStreamWriter):
    """Start a stream with state, using one state store per core at most.

    Every micro-batch commits all stores, also those without a row, so a store
    for each of many shuffle partitions would cost more than the messages do. A
    restarted stream keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def start_live_snapshot(
    spark: SparkSession,
    messages: DataFrame,
    watchlist: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    compact_after: int = COMPACT_AFTER,
):
    """Start the streaming job that keeps the latest closed candle of every
    watched symbol in a snapshot under ``sink_path``.

    ``messages`` is a streaming DataFrame of landed frames. Per-symbol state
    (the highest-seq closed candle) lives in the checkpoint, so a stopped job
    restarts where it left off and ends with the same snapshot as one
    uninterrupted run; the maximum by seq does not depend on the order or
    grouping of micro-batches. Each batch writes only the symbols whose candle
    has changed, in one step, so :func:`read_snapshot` works at any moment and a
    repeated batch replaces its first attempt. Copies of a seq are not dropped
    first: they carry the same candle.
    """
    empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in CHANGE_SCHEMA.fields[1:]]
    silent = watched_symbols(watchlist).join(_latest_changes(spark, sink_path), "symbol", "left_anti")
    _record(silent.select("symbol", *empty), sink_path, -1)

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = _latest_changes(spark, sink_path).select("symbol", "seq")
        _record(batch.join(known, ["symbol", "seq"], "left_anti"), sink_path, batch_id)
        if len(current_version(spark, sink_path)[1]) > compact_after:
            _record(_latest_changes(spark, sink_path), sink_path, batch_id, compact=True)

    writer = (
        latest_candle(_counting_frames(messages, watchlist))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return start_stateful(spark, writer.trigger(**(trigger or {"availableNow": True})))


def read_snapshot(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every watched symbol with its latest closed candle, null until the first one."""
    if not current_version(spark, sink_path)[0]:
        raise FileNotFoundError(f"no snapshot under {sink_path}")
    return _latest_changes(spark, sink_path).select("symbol", *LIVE_FIELDS)


def land_in_seq_order(messages: DataFrame, path: str, ranges: int, files: int = 1) -> None:
    """Write a landed message table as ``ranges`` contiguous seq ranges, one
    write after another, so a file stream over ``path`` (which takes the
    oldest files first) replays the messages range by range in arrival
    order. Every range becomes ``files`` files, each sorted by seq, however the
    table is stored; a stream that takes as many at once has a micro-batch per range.

    Range edges come from a distributed quantile of seq. Each range is
    written by its own parallel job, which reads only that range's row
    groups when the table is stored in seq order, as landed messages are. A
    stream reading a landing folder that already receives files in order
    needs none of this.
    """
    ranges = max(1, int(ranges))
    cuts = sorted(set(messages.approxQuantile("seq", [i / ranges for i in range(1, ranges)], 0.001))) if ranges > 1 else []
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = messages
        if lo is not None:
            part = part.filter(F.col("seq") >= F.lit(int(lo)))
        if hi is not None:
            part = part.filter(F.col("seq") < F.lit(int(hi)))
        part.repartition(files, "seq").sortWithinPartitions("seq").write.mode("append").parquet(path)


def message_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over a folder of landed message files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
