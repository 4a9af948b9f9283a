"""Labels that follow the live feed without recomputing the history.

For every symbol a carry is kept: the running volume delta, both sums of the
exponential mean, the last bars that rolling means still need, and the last
feature rows, whose labels may wait for later closes. New bars continue from
there: they get the features of a full run, and waiting labels are settled.

A symbol starts anew when its archives have changed, or when a live bar arrives
that is older than its last one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import ema_distance, volume_delta
from candlewick.operators.indicators import ATR_PERIOD, EMA_SPAN, RSI_PERIOD, drop_warmup, price_windows
from candlewick.operators.joins import join_small
from candlewick.operators.labels import FAST_HORIZON, SLOW_HORIZON, VOLUME_WINDOW, label_rows
from candlewick.operators.series import DEFAULT_LAYOUT, SeriesLayout, add_ema, add_running_sum, ema_decay, materialize
from candlewick.plans import history
from candlewick.schemas import BAR_COLUMNS, BAR_SCHEMA, FEATURE_COLUMNS, LABELLED_COLUMNS, feature_schema, labelled_schema
from candlewick.sources.archives import archive_manifest
from candlewick.sources.storage import BY_MONTH, read_by_symbol, saved, write_by_symbol, write_partitions, write_table

# Bars that the rolling means of the next bar reach back to, and feature rows that waiting labels do.
TAIL_BARS = max(RSI_PERIOD, ATR_PERIOD)
TAIL_ROWS = max(FAST_HORIZON, SLOW_HORIZON) + VOLUME_WINDOW - 1

SOURCE = T.StructField("source", T.StringType())
# Whether the label waited for later bars when only archives were known; null for a row that archives don't give.
WAITED = T.StructField("waited", T.BooleanType())

LABEL_SCHEMA = T.StructType([*labelled_schema().fields, SOURCE, T.StructField("pending", T.BooleanType()), WAITED])
CARRY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("last_bar", T.TimestampNTZType()),
        T.StructField("cvd", T.DoubleType()),
        T.StructField("ema_sum", T.DoubleType()),
        T.StructField("ema_weight", T.DoubleType()),
        T.StructField("bars", T.ArrayType(T.StructType([*BAR_SCHEMA.fields[1:], SOURCE]))),
        T.StructField("rows", T.ArrayType(T.StructType([*LABEL_SCHEMA.fields[1:]]))),
    ]
)


@dataclass(frozen=True)
class LiveTables:
    """Folders that the live labels keep under one root, beside the history tables."""

    root: str

    @property
    def bars(self) -> str:
        return f"{self.root}/live_bars"

    @property
    def labels(self) -> str:
        return f"{self.root}/live_labels"

    @property
    def carry(self) -> str:
        return f"{self.root}/live_carry"


def _last_rows(rows: DataFrame, columns: list[str], k: int, name: str) -> DataFrame:
    """The ``k`` latest rows of every symbol as an ordered array."""
    latest = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    kept = rows.withColumn("_age", F.row_number().over(latest)).filter(F.col("_age") <= k)
    return kept.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def _continued_indicators(bars: DataFrame, carry: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Indicators of ``bars`` and of the carried ones before them, the latter marked ``_old`` and incomplete."""
    old = carry.select("symbol", F.inline("bars"), F.lit(True).alias("_old"))
    series = bars.select(*BAR_COLUMNS, "source", F.lit(False).alias("_old")).unionByName(old)
    rows = materialize(price_windows(series, layout)).withColumn("volume_delta", volume_delta())
    rows = rows.withColumn("_delta", F.when(~F.col("_old"), F.col("volume_delta")))
    rows = rows.withColumn("_close", F.when(~F.col("_old"), F.col("close")))
    rows = add_running_sum(rows, "_delta", "_sum", layout)
    rows = add_ema(rows, "_close", "_mean", EMA_SPAN, layout, weight="_weight")

    sums = carry.select("symbol", "cvd", "ema_sum", "ema_weight", F.size("bars").alias("_tail"))
    rows = join_small(rows, sums, "symbol", "left")
    cvd = F.when(F.coalesce("cvd", "_sum").isNotNull(), F.coalesce("cvd", F.lit(0.0)) + F.coalesce("_sum", F.lit(0.0)))
    decay = F.pow(F.lit(ema_decay(EMA_SPAN)), (F.col("_pos") - F.col("_tail") + 1).cast("double"))
    weight = F.col("_weight") + F.coalesce(decay * F.col("ema_weight"), F.lit(0.0))
    total = F.coalesce(F.col("_mean") * F.col("_weight"), F.lit(0.0)) + decay * F.col("ema_sum")
    mean = F.when(F.col("ema_weight") > 0, total / weight).otherwise(F.col("_mean"))
    rows = rows.withColumn("feature_cvd", cvd).withColumn("ema_200", mean).withColumn("_weight", weight)
    return rows.withColumn("feature_dist_ema_200", ema_distance())


def continue_labels(bars: DataFrame, carry: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """Labelled rows that ``bars`` add or settle, and the carry after them.

    ``bars`` have a ``source`` and come after the last bar of their symbol's
    carry; a symbol without one begins with them.
    """
    carry = join_small(carry, bars.select("symbol").distinct(), "symbol", "left_semi")
    indicators = materialize(_continued_indicators(bars, carry, layout))
    new = drop_warmup(indicators.filter(~F.col("_old"))).select(
        *FEATURE_COLUMNS, "source", F.lit(True).alias("pending"), F.lit(None).cast("boolean").alias("waited")
    )
    old = carry.select("symbol", F.inline("rows")).drop("target")
    rows = new.unionByName(old).withColumnRenamed("pending", "_open")
    rows = materialize(label_rows(rows, layout).withColumnRenamed("censored", "pending"))

    last = indicators.groupBy("symbol").agg(F.max_by(F.struct(
        F.col("timestamp").alias("last_bar"), F.col("feature_cvd").alias("cvd"),
        F.coalesce(F.col("ema_200") * F.col("_weight"), F.lit(0.0)).alias("ema_sum"), F.col("_weight").alias("ema_weight"),
    ), "timestamp").alias("_last")).select("symbol", "_last.*")
    tails = _last_rows(indicators, [*BAR_COLUMNS[1:], "source"], TAIL_BARS, "bars").join(
        _last_rows(rows, LABEL_SCHEMA.fieldNames()[1:], TAIL_ROWS, "rows"), "symbol", "left"
    )
    after = last.join(tails, "symbol").withColumn("rows", F.coalesce("rows", F.array().cast(CARRY_SCHEMA["rows"].dataType)))
    return rows.filter("_open").select(*LABEL_SCHEMA.fieldNames()), after.select(*CARRY_SCHEMA.fieldNames())


def _store(spark: SparkSession, labelled: DataFrame, carry: DataFrame, tables: LiveTables, anew: DataFrame | None = None) -> None:
    """Put rows in place, and then the carry: after a stop in between, the next run repeats the same rows.

    Only months with such rows are written again. Symbols in ``anew`` lose all their older rows.
    """
    month = F.date_format("timestamp", "yyyy-MM")
    labelled, carry = saved(labelled.withColumn("month", month), "labelled"), saved(carry, "carry")
    rows = labelled
    if anew is None:
        first = labelled.agg(F.min("month")).first()[0]
        months = labelled.select("symbol", "month").distinct()
        earlier = _stored_labels(spark, tables, month=True).filter(F.col("month") >= first)
        earlier = join_small(earlier, months, ["symbol", "month"], "left_semi")
        rows = rows.unionByName(earlier.join(labelled.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti"))
    write_partitions(rows.repartition("symbol", "month").sortWithinPartitions("symbol", "month", "timestamp"), tables.labels, BY_MONTH, anew is not None)
    replaced = carry.select("symbol") if anew is None else anew
    others = read_by_symbol(spark, tables.carry, CARRY_SCHEMA).join(replaced, "symbol", "left_anti")
    write_table(others.unionByName(carry), tables.carry)


def _stored_labels(spark: SparkSession, tables: LiveTables, month: bool = False) -> DataFrame:
    schema = T.StructType([*LABEL_SCHEMA.fields, *[T.StructField("month", T.StringType())] * month])
    return read_by_symbol(spark, tables.labels, schema)


def _start_anew(spark: SparkSession, archived: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and carry of symbols from their archives, and from live bars up to the archives' last one.

    Symbols without archives begin with their live bars.
    """
    nothing = spark.createDataFrame([], CARRY_SCHEMA)
    archived = archived.select(*BAR_COLUMNS, F.lit("archive").alias("source"))
    symbols = saved(archived.select("symbol").distinct(), "archived-symbols")
    labelled, carry = continue_labels(archived.unionByName(live.join(symbols, "symbol", "left_anti")), nothing)

    def first_seen(source, pending):
        return F.when(source == "archive", pending)

    labelled = saved(labelled.withColumn("waited", first_seen(F.col("source"), F.col("pending"))), "archive-labels")
    carry = saved(carry.withColumn("rows", F.transform(
        "rows", lambda row: row.withField("waited", first_seen(row["source"], row["pending"]))
    )), "archive-carry")

    fillers = live.join(symbols, "symbol", "left_semi").join(carry.select("symbol", "last_bar"), "symbol")
    fillers = saved(fillers.filter("timestamp <= last_bar").drop("last_bar"), "fillers")
    if fillers.isEmpty():
        return labelled, carry
    symbols = fillers.select("symbol").distinct()
    known = labelled.select("symbol", "timestamp", "waited")
    filled, filled_carry = continue_labels(archived.join(symbols, "symbol", "left_semi").unionByName(fillers), nothing)
    filled = filled.drop("waited").join(known, ["symbol", "timestamp"], "left")
    tail = filled_carry.select("symbol", F.inline("rows")).drop("waited").join(known, ["symbol", "timestamp"], "left")
    tail = _last_rows(tail, LABEL_SCHEMA.fieldNames()[1:], TAIL_ROWS, "rows")
    filled_carry = filled_carry.drop("rows").join(tail, "symbol")
    return (
        labelled.join(symbols, "symbol", "left_anti").unionByName(filled),
        carry.join(symbols, "symbol", "left_anti").unionByName(filled_carry),
    )


def update_labels(spark: SparkSession, requests: DataFrame, archives: DataFrame, live: DataFrame, root: str) -> DataFrame:
    """Bring the labelled table under ``root`` up to the archives and live bars present now.

    Returns every labelled row with its ``source``, whether its label is still
    ``pending``, and its ``change`` against labels from archives alone: a
    ``new`` row, a ``settled`` label, or ``kept``. Several runs over growing
    input end in the same table as one run over all of it.
    """
    tables = LiveTables(root)
    status = history.read_status(spark, history.HistoryTables(root))
    changed = saved(history.changed_symbols(archive_manifest(requests), archives, status), "changed")
    archived = history.refresh_history(spark, requests, archives, root)

    live = live.join(archived.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti")
    live = saved(live.select(*BAR_COLUMNS, F.lit("live").alias("source")), "live")
    unseen = saved(live.drop("source").subtract(read_by_symbol(spark, tables.bars, BAR_SCHEMA)), "unseen")
    carry = read_by_symbol(spark, tables.carry, CARRY_SCHEMA)
    late = unseen.join(carry, "symbol").filter("timestamp <= last_bar").select("symbol")
    unknown = archived.select("symbol").union(live.select("symbol")).distinct().join(carry, "symbol", "left_anti").select("symbol")
    anew = saved(changed.union(late).union(unknown).distinct(), "anew")
    if not anew.isEmpty():
        labelled, carry = _start_anew(spark, *(rows.join(anew, "symbol", "left_semi") for rows in (archived, live)))
        _store(spark, labelled, carry, tables, anew)

    carry = read_by_symbol(spark, tables.carry, CARRY_SCHEMA)
    later = saved(live.join(carry.select("symbol", "last_bar"), "symbol").filter("timestamp > last_bar").drop("last_bar"), "later")
    if not later.isEmpty():
        _store(spark, *continue_labels(later, carry), tables)
    if not unseen.isEmpty():
        write_by_symbol(live, tables.bars, BAR_COLUMNS)
    return labels_with_change(spark, tables)


def labels_with_change(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """The labelled table as :func:`update_labels` returns it."""
    change = F.when(F.col("waited").isNull(), "new").when(F.col("waited") & ~F.col("pending"), "settled").otherwise("kept")
    followed = read_by_symbol(spark, tables.carry, CARRY_SCHEMA).select("symbol")
    rows = join_small(_stored_labels(spark, tables), followed, "symbol", "left_semi")
    return rows.select(*LABELLED_COLUMNS, "source", "pending", change.alias("change"))
