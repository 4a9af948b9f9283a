"""How complete and how fresh each symbol's archived history is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.ingest import STATUS_LOADED
from candlewick.operators.joins import join_small
from candlewick.operators.series import DEFAULT_LAYOUT, SeriesLayout, drop_halo, number_rows, row_window

BAR_MINUTES = 5


def archive_freshness(manifest: DataFrame, landings: DataFrame) -> DataFrame:
    """Requested archives that landed again, the last time after their month had ended (UTC).

    Copies of a landing count once; files outside the manifest are ignored.
    """
    per_path = (
        join_small(landings, manifest.select("path"), "path", "left_semi")
        .groupBy("path")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("landing_id").alias("n_landings"),
        )
    )
    month_end = F.expr("make_timestamp(year + month div 12, month % 12 + 1, 1, 0, 0, 0, 'UTC')")
    again = (F.col("first_landed_at") < F.col("last_landed_at")) & (F.col("last_landed_at") >= month_end)
    return manifest.join(per_path, "path").filter(again).select(
        "symbol", "interval", "year", "month", "path", "first_landed_at", "last_landed_at", "n_landings"
    )


def bar_gaps(bars: DataFrame, status: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Holes between neighbouring bars of a symbol: the bars around each, how
    many are missing, and how many of the months it touches have no loaded
    archive. Zero such months means that the archives themselves lack the bars.
    """
    rows = number_rows(bars.select("symbol", "timestamp"), layout, before=1)
    rows = drop_halo(rows.withColumn("last_before", F.lag("timestamp").over(row_window(layout))))
    steps = F.floor(F.timestamp_diff("MINUTE", F.col("last_before"), F.col("timestamp")) / BAR_MINUTES)
    gaps = rows.select("symbol", "last_before", F.col("timestamp").alias("first_after"), (steps - 1).alias("missing_bars"))

    month = F.col("year") * 12 + F.col("month")
    loaded = status.groupBy("symbol", month.alias("m")).agg(F.bool_or(F.col("status") == STATUS_LOADED).alias("loaded"))
    # At most one entry per month that a history request covers.
    unloaded = loaded.filter(~F.col("loaded")).groupBy("symbol").agg(F.collect_list("m").alias("_months"))
    first, last = (F.year(c) * 12 + F.month(c) for c in ("last_before", "first_after"))
    touched = F.size(F.filter(F.coalesce("_months", F.array().cast("array<int>")), lambda m: m.between(first, last)))
    return gaps.filter("missing_bars >= 1").join(unloaded, "symbol", "left").select(
        "symbol", "last_before", "first_after", "missing_bars", touched.cast("long").alias("unloaded_months")
    )
