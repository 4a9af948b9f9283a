"""Row positions, neighbour rows and running scans over per-symbol series.

Indicators and labels count rows, not time: "the 13 rows before", "the next 16
closes", "row i of n". A window partitioned by symbol alone would put a whole
series in one task, and one symbol may hold a large share of all bars. Instead
every series is cut into time buckets and the table is hash-partitioned by
``(symbol, bucket)`` once:

* positions come from per-bucket row counts, summed over the small table of
  buckets;
* a window that needs rows from a neighbouring bucket gets copies of them
  (``halo`` rows). Row counts of short cells within the buckets tell which rows
  these are, so copies travel in the same shuffle and every row is sorted once;
* running sums and the exponential mean carry a per-bucket total forward
  through the bucket table and add it back to each row.

Only the bucket table (one row per symbol and bucket) is ever ordered per
symbol. Internal columns start with an underscore and are dropped by the
public operators.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.joins import join_small

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Cells of a bucket, each an hour if the bucket spans 30 days; rows near a bucket's edge are found by whole cells.
BUCKET_CELLS = 720

# Rows of a sub-block in the exponential-mean scan; q^-B must stay far from overflow.
EMA_MAX_BLOCK = 1024


@dataclass(frozen=True)
class SeriesLayout:
    """How a keyed, ordered series is cut into buckets.

    ``bucket_ms`` is the longest time span of a bucket; 30 days hold at most
    8,640 five-minute bars. A series with so many rows that such a span would
    hold more than ``bucket_rows`` gets shorter buckets. ``partitions`` is the
    number of hash partitions; by default the session's
    ``spark.sql.shuffle.partitions``, or one per ``bucket_rows`` if that is more.
    """

    key: str = "symbol"
    order: str = "timestamp"
    bucket_ms: int = 30 * DAY_MS
    partitions: int | None = None
    bucket_rows: int = 100_000

    def _micros(self, width_ms: Column | int) -> tuple[Column, Column]:
        """A row's time since 1970 and the width of its bucket, in microseconds."""
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        width = (F.lit(width_ms) if isinstance(width_ms, int) else width_ms) * F.lit(1000).cast("long")
        return F.timestamp_diff("MICROSECOND", epoch, F.col(self.order)), width

    def bucket(self, width_ms: Column | int) -> Column:
        """The number of a row's bucket, where buckets of its series span ``width_ms``."""
        micros, width = self._micros(width_ms)
        return F.floor((micros - F.pmod(micros, width)) / width).cast("long")

    def cell(self, width_ms: Column | int) -> Column:
        """The number of a row's cell within such a bucket."""
        micros, width = self._micros(width_ms)
        return F.floor(F.pmod(micros, width) / (width / BUCKET_CELLS)).cast("int")

    def num_partitions(self, df: DataFrame, rows: int = 0) -> int:
        if self.partitions:
            return int(self.partitions)
        return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // self.bucket_rows))


DEFAULT_LAYOUT = SeriesLayout()

INTERNAL = ["_bucket", "_cell", "_pos", "_n", "_off", "_cnt", "_halo"]


def with_buckets(df: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> tuple[DataFrame, DataFrame, int]:
    """``df`` with ``_bucket`` and ``_cell``, the row count of every cell, and the number of partitions that suits it.

    Rows are counted per series and hour. The fullest hour of a series sets how
    long its buckets may be, so that none holds many more than ``bucket_rows``.
    Where cells are hours, these counts are theirs too, and rows are read once.
    """
    hour = layout.bucket(HOUR_MS).alias("_hour")
    hours = materialize(df.groupBy(layout.key, hour).agg(F.count(F.lit(1)).alias("_rows")))
    width = F.floor(F.lit(float(HOUR_MS) * layout.bucket_rows) / F.max("_rows")).cast("long")
    series = hours.groupBy(layout.key).agg(F.sum("_rows").alias("_rows"), F.greatest(width, F.lit(1)).alias("_width"))
    rows, narrowest = series.agg(F.sum("_rows"), F.min("_width")).first()
    partitions = layout.num_partitions(df, rows or 0)
    if narrowest is None or narrowest >= layout.bucket_ms:
        rows = df.withColumns({"_bucket": layout.bucket(layout.bucket_ms), "_cell": layout.cell(layout.bucket_ms)})
        if layout.bucket_ms != BUCKET_CELLS * HOUR_MS:
            return rows, _cell_counts(rows, layout), partitions
        bucket, cell = F.floor(F.col("_hour") / BUCKET_CELLS), F.pmod("_hour", F.lit(BUCKET_CELLS)).cast("int")
        return rows, hours.select(layout.key, bucket.alias("_bucket"), cell.alias("_cell"), "_rows"), partitions
    dense = series.filter(F.col("_width") < layout.bucket_ms).select(layout.key, "_width")
    own = F.coalesce("_width", F.lit(layout.bucket_ms).cast("long"))
    rows = join_small(df, dense, layout.key, "left").withColumns({"_bucket": layout.bucket(own), "_cell": layout.cell(own)})
    rows = rows.drop("_width")
    return rows, _cell_counts(rows, layout), partitions


def _cell_counts(rows: DataFrame, layout: SeriesLayout) -> DataFrame:
    return materialize(rows.groupBy(layout.key, "_bucket", "_cell").agg(F.count(F.lit(1)).alias("_rows")))


def materialize(df: DataFrame, keep_order: bool = False) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and
    continue from the saved rows.

    Used where one numbered table feeds several branches (windows, bucket
    totals): each branch then reads the saved rows instead of re-running the
    scan and shuffle. The rows are persisted while the checkpoint is written so
    the plan runs once, and a lost executor costs a re-read, not a re-run.

    With ``keep_order`` later windows over the same buckets neither shuffle nor
    sort the saved rows again. Adaptive execution forgets how rows are laid out,
    so it is off while such rows are saved.
    """
    from pyspark import StorageLevel

    from candlewick.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"} if keep_order else {}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return kept.checkpoint(eager=True)
        finally:
            kept.unpersist()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def strip_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def _bucket_table(cells: DataFrame, layout: SeriesLayout, before: int, after: int) -> DataFrame:
    """One row per (key, bucket): row count, first position, series length and,
    for halo rows, the neighbouring buckets within ``before``/``after`` rows."""
    key = layout.key
    counts = cells.groupBy(key, "_bucket").agg(F.sum("_rows").alias("_cnt"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    stats = counts.select(
        key,
        "_bucket",
        "_cnt",
        F.coalesce(
            F.sum("_cnt").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("long").alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(key)).cast("long").alias("_n"),
    )
    entry = F.struct(
        F.col("_bucket").alias("b"), F.col("_off").alias("o"), F.col("_cnt").alias("c")
    )
    near = F.array().cast("array<struct<b:bigint,o:bigint,c:bigint>>")
    if before > 0:
        last = F.col("_off") + F.col("_cnt") - 1
        following = F.collect_list(entry).over(by_key.rowsBetween(1, before))
        near = F.concat(near, F.filter(following, lambda x: x["o"] - before <= last))
    if after > 0:
        preceding = F.collect_list(entry).over(by_key.rowsBetween(-after, -1))
        near = F.concat(near, F.filter(preceding, lambda x: x["o"] + x["c"] - 1 + after >= F.col("_off")))
    return stats.withColumn("_near", near)


def _copied_cells(cells: DataFrame, stats: DataFrame, layout: SeriesLayout, before: int, after: int) -> DataFrame:
    """The buckets (``_to``) that need a cell's rows, for cells that more than their own one needs.

    ``_at`` is the position of the cell's first row.
    """
    key = layout.key
    earlier = Window.partitionBy(key, "_bucket").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("_in", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).join(stats, [key, "_bucket"])
    first = F.col("_off") + F.col("_in")
    needed = F.filter("_near", lambda x: (first + F.col("_rows") > x["o"] - before) & (first < x["o"] + x["c"] + after))
    targets = F.transform(needed, lambda x: x["b"])
    shared = placed.withColumn("_at", first).withColumn("_targets", targets).filter(F.size("_targets") > 0)
    return shared.select(key, "_bucket", "_cell", "_at", F.explode(F.concat(F.array("_bucket"), "_targets")).alias("_to"))


def number_rows(
    df: DataFrame,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``_pos`` (0-based row position in its series) and ``_n`` (series
    length), plus ``_off``/``_cnt`` of the row's bucket.

    With ``before``/``after`` > 0 the result also holds halo rows
    (``_halo = true``): copies of at least the ``before`` rows ahead of each
    bucket and the ``after`` rows behind it, tagged with the bucket that needs
    them. Windows over :func:`row_window` then see every neighbour they need;
    drop halo rows afterwards with :func:`drop_halo`.
    """
    key = layout.key
    rows, cells, partitions = with_buckets(df, layout)
    stats = _bucket_table(cells, layout, before, after)
    first = F.col("_off")
    if before > 0 or after > 0:
        copied = materialize(_copied_cells(cells, stats, layout, before, after))
        rows = join_small(rows, copied.drop("_at"), [key, "_bucket", "_cell"], "left")
        rows = rows.withColumn("_bucket", F.coalesce("_to", "_bucket")).drop("_to")
        starts = copied.groupBy(key, F.col("_to").alias("_bucket")).agg(F.min("_at").alias("_first"))
        stats = stats.join(starts, [key, "_bucket"], "left")
        first = F.least("_off", "_first")
    stats = stats.select(key, "_bucket", "_cnt", "_off", "_n", first.alias("_first"))
    rows = join_small(rows.drop("_cell").repartition(partitions, key, "_bucket"), stats, [key, "_bucket"])
    rows = rows.withColumn("_pos", F.col("_first") + F.row_number().over(row_window(layout)) - 1).drop("_first")
    own = (F.col("_pos") >= F.col("_off")) & (F.col("_pos") < F.col("_off") + F.col("_cnt"))
    return rows.withColumn("_halo", ~own)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_halo"))


def row_window(layout: SeriesLayout = DEFAULT_LAYOUT) -> Window:
    """Window over a bucket's rows (and its halo rows) in series order."""
    return Window.partitionBy(layout.key, "_bucket").orderBy(layout.order)


def full_mean(value: Column | str, rows: int, layout: SeriesLayout = DEFAULT_LAYOUT) -> Column:
    """Mean over this row and the ``rows - 1`` before it; null unless all
    ``rows`` values exist and are non-null."""
    value = F.col(value) if isinstance(value, str) else value
    frame = row_window(layout).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(value).over(frame) == rows, F.avg(value).over(frame))


def add_running_sum(
    df: DataFrame, value: str, out: str, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """``out`` = sum of ``value`` over this and all earlier rows of the series,
    nulls skipped, null while every value so far is null.

    Expects numbered rows without halo rows.
    """
    key = layout.key
    running = row_window(layout).rowsBetween(Window.unboundedPreceding, 0)
    totals = df.groupBy(key, "_bucket").agg(
        F.sum(value).alias("_bs"), F.count(value).alias("_bc")
    )
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_bs").over(earlier), F.lit(0.0)).alias("_cs"),
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_cc"),
    )
    out_col = F.when(
        F.col("_cc") + F.count(value).over(running) > 0,
        F.col("_cs") + F.coalesce(F.sum(value).over(running), F.lit(0.0)),
    )
    return df.join(carry, [key, "_bucket"]).withColumn(out, out_col).drop("_cs", "_cc")


def ema_decay(span: float) -> float:
    if span <= 1:
        raise ValueError("span must be greater than 1")
    return 1.0 - 2.0 / (span + 1.0)


def add_ema(
    df: DataFrame,
    value: str,
    out: str,
    span: float = 200,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    weight: str | None = None,
) -> DataFrame:
    """Bias-adjusted exponential mean by row position.

    ``out`` at row t = sum(q^(t-j) * x_j) / sum(q^(t-j)) over rows j <= t with
    non-null x, q = 1 - 2 / (span + 1); null while there is none.

    The sum is split three ways so no power of q overflows: a running sum
    inside sub-blocks of at most ``EMA_MAX_BLOCK`` rows, a carry between the
    sub-blocks of one bucket, and a carry between buckets. Terms older than
    the point where q^d underflows to zero in double precision are exactly
    zero, so the bucket carry only looks that far back.

    ``weight`` names a column for the divisor, which a later continuation of the
    series needs.

    Expects numbered rows without halo rows.
    """
    key = layout.key
    q = ema_decay(span)
    lnq = -math.log(q)
    block = max(1, min(EMA_MAX_BLOCK, int(230.0 / lnq)))
    reach = int(math.ceil(745.2 / lnq)) + 1
    q_block = q**block

    x = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    present = F.when(F.col(value).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    k = F.col("_pos") - F.col("_off")
    rows = df.withColumn("_sb", F.floor(k / block).cast("long")).withColumn(
        "_kk", (k - F.col("_sb") * block).cast("int")
    )
    sb_last = F.least(
        F.col("_off") + (F.col("_sb") + 1) * block - 1, F.col("_off") + F.col("_cnt") - 1
    )
    to_end = F.pow(F.lit(q), (sb_last - F.col("_pos")).cast("double"))
    sub = rows.groupBy(key, "_bucket", "_sb").agg(
        F.sum(x * to_end).alias("en"),
        F.sum(present * to_end).alias("ed"),
        F.first("_cnt").alias("_c"),
        F.first("_off").alias("_o"),
    )
    carry_type = "array<struct<sb:bigint,cn:double,cd:double>>"
    per_bucket = sub.groupBy(key, "_bucket").agg(
        F.sort_array(F.collect_list(F.struct("_sb", "en", "ed"))).alias("_L"),
        F.first("_c").alias("_c"),
        F.first("_o").alias("_o"),
    )
    per_bucket = per_bucket.withColumn(
        "_acc",
        F.expr(
            f"""aggregate(_L,
                named_struct('zn', 0D, 'zd', 0D, 'out', cast(array() as {carry_type})),
                (acc, y) -> named_struct(
                    'zn', acc.zn * {q_block!r}D + y.en,
                    'zd', acc.zd * {q_block!r}D + y.ed,
                    'out', concat(acc.out, array(named_struct('sb', y._sb, 'cn', acc.zn, 'cd', acc.zd)))))"""
        ),
    )
    last_len = (F.col("_c") - (F.size("_L") - 1) * block).cast("double")
    last_sub = F.element_at("_L", -1)
    last_carry = F.element_at("_acc.out", -1)
    ends = per_bucket.select(
        key,
        "_bucket",
        (F.col("_o") + F.col("_c") - 1).alias("_last"),
        F.col("_acc.out").alias("_C"),
        (last_sub["en"] + F.pow(F.lit(q), last_len) * last_carry["cn"]).alias("_En"),
        (last_sub["ed"] + F.pow(F.lit(q), last_len) * last_carry["cd"]).alias("_Ed"),
    )
    by_end = Window.partitionBy(key).orderBy("_last")
    recent = F.collect_list(F.struct("_last", "_En", "_Ed")).over(by_end.rangeBetween(-reach, 0))
    ends = ends.withColumn(
        "_Z",
        F.aggregate(
            recent,
            F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("d")),
            lambda acc, y: F.struct(
                (acc["n"] + F.pow(F.lit(q), (F.col("_last") - y["_last"]).cast("double")) * y["_En"]).alias("n"),
                (acc["d"] + F.pow(F.lit(q), (F.col("_last") - y["_last"]).cast("double")) * y["_Ed"]).alias("d"),
            ),
        ),
    )
    ends = ends.withColumn("_Zp", F.lag("_Z").over(by_end)).select(key, "_bucket", "_C", "_Zp")

    # A power costs more than all else here, so each is computed once per row, below the windows.
    kk = F.col("_kk").cast("double")
    exponents = {"_up": -kk, "_down": kk, "_sub": kk + 1, "_all": k.cast("double") + 1}
    rows = rows.withColumns({name: F.pow(F.lit(q), exponent) for name, exponent in exponents.items()})
    in_sub = Window.partitionBy(key, "_bucket", "_sb").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_n = F.col("_down") * F.sum(x * F.col("_up")).over(in_sub)
    local_d = F.col("_down") * F.sum(present * F.col("_up")).over(in_sub)
    sub_carry = F.element_at("_C", (F.col("_sb") + 1).cast("int"))
    num = (
        local_n
        + F.col("_sub") * sub_carry["cn"]
        + F.col("_all") * F.coalesce(F.col("_Zp.n"), F.lit(0.0))
    )
    den = (
        local_d
        + F.col("_sub") * sub_carry["cd"]
        + F.col("_all") * F.coalesce(F.col("_Zp.d"), F.lit(0.0))
    )
    result = rows.join(ends, [key, "_bucket"]).withColumn(
        out, F.when(den > 0, num / den)
    )
    result = result.withColumn(weight, den) if weight else result
    return result.drop("_sb", "_kk", "_C", "_Zp", *exponents)
