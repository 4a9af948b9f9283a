"""From archive lines to clean bars: month status, typed months, deduplication.

A month is usable only as a whole: one malformed line rejects its archive, as
a failed download would. Bars of usable months are appended, and a repeated
timestamp keeps the copy from the earliest month, then the earliest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_ms_to_timestamp
from candlewick.schemas import BAR_COLUMNS, PRICE_FIELDS
from candlewick.sources.archives import parse_fields, usable_line

STATUS_LOADED = "loaded"
STATUS_MISSING = "missing"
STATUS_UNREADABLE = "unreadable"
STATUS_REJECTED = "rejected"

BAR_VALUES = ["open", "high", "low", "close", "volume", "number_of_trades", "taker_buy_base"]


def parsed_scan(scan: DataFrame) -> DataFrame:
    """Scanned archives with the fields of each line that ingest needs in place of its text.

    Status and bars both need them; saved in this form, lines are parsed only once.
    """
    if "line" not in scan.columns:
        return scan
    return parse_fields(scan).select("path", "line_no", "open_time", *PRICE_FIELDS, "number_of_trades", "bad")


def line_summary(scan: DataFrame) -> DataFrame:
    """Per scanned archive: whether it was unreadable, its line count and
    whether any line breaks the ingest rules."""
    return parsed_scan(scan).groupBy("path").agg(
        F.bool_or(F.col("line_no") == 0).alias("unreadable"),
        F.count_if(F.col("line_no") > 0).alias("n_lines"),
        F.bool_or((F.col("line_no") > 0) & ~usable_line()).alias("any_bad"),
    )


def archive_status(manifest: DataFrame, archives: DataFrame, scan: DataFrame) -> DataFrame:
    """Status of every requested month: loaded, missing, unreadable or rejected.

    ``manifest`` lists requested months with their path; ``archives`` is the
    landed listing; ``scan`` is :func:`scan_zipped_klines` of the requested
    archives, parsed or not. ``n_lines`` counts the first member's lines of loaded and
    rejected months; ``modification_time`` is null for a missing file.
    """
    landed = archives.select("path", "modification_time").withColumn("_present", F.lit(True))
    summary = line_summary(scan)
    status = F.when(F.col("_present").isNull(), F.lit(STATUS_MISSING)).when(
        F.coalesce(F.col("unreadable"), F.lit(False)), F.lit(STATUS_UNREADABLE)
    ).when(
        (F.coalesce(F.col("n_lines"), F.lit(0)) == 0) | F.col("any_bad"), F.lit(STATUS_REJECTED)
    ).otherwise(F.lit(STATUS_LOADED))
    out = manifest.join(landed, "path", "left").join(summary, "path", "left").withColumn("status", status)
    n_lines = F.when(
        F.col("status").isin(STATUS_LOADED, STATUS_REJECTED), F.coalesce(F.col("n_lines"), F.lit(0))
    ).cast("long")
    return out.select(
        "symbol",
        "interval",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "path",
        "status",
        n_lines.alias("n_lines"),
        F.col("modification_time").cast("timestamp").alias("modification_time"),
    )


def union_months(status: DataFrame, scan: DataFrame) -> DataFrame:
    """Typed bars of every loaded month, duplicates kept, with the month and
    line they came from."""
    loaded = status.filter(F.col("status") == STATUS_LOADED).select("path", "symbol", "interval", "year", "month")
    lines = parsed_scan(scan).filter(F.col("line_no") > 0)
    typed = lines.join(loaded, "path").select(
        "symbol",
        "interval",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("line_no").cast("long").alias("line_no"),
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        *[F.col(c).cast("float").alias(c) for c in ("open", "high", "low", "close", "volume")],
        F.col("number_of_trades").try_cast("int").alias("number_of_trades"),
        F.col("taker_buy_base").cast("float").alias("taker_buy_base"),
    )
    return typed


def dedupe_bars(months: DataFrame) -> DataFrame:
    """One bar per (symbol, timestamp): the copy of the earliest month, then
    the earliest line. Partial aggregation runs before the shuffle, so many
    copies of one bar never travel together."""
    values = F.struct(*[F.col(c) for c in BAR_VALUES])
    order = F.struct("year", "month", "line_no", "interval")
    kept = months.groupBy("symbol", "timestamp").agg(F.min_by(values, order).alias("_v"))
    return kept.select("symbol", "timestamp", *[F.col(f"_v.{c}").alias(c) for c in BAR_VALUES]).select(
        *BAR_COLUMNS
    )


def duplicate_bars(months: DataFrame) -> DataFrame:
    """Bars present more than once in the usable months: number of copies,
    number of distinct value sets (null equal to null) and the copy kept."""
    first = F.min(F.struct("year", "month", "line_no")).alias("_first")
    versions = months.groupBy("symbol", "timestamp", *BAR_VALUES).agg(
        F.count(F.lit(1)).alias("_copies"), first
    )
    per_bar = versions.groupBy("symbol", "timestamp").agg(
        F.sum("_copies").cast("long").alias("n_copies"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min("_first").alias("_kept"),
    )
    return per_bar.filter(F.col("n_copies") > 1).select(
        "symbol",
        "timestamp",
        "n_copies",
        "n_versions",
        F.col("_kept.year").alias("kept_year"),
        F.col("_kept.month").alias("kept_month"),
        F.col("_kept.line_no").alias("kept_line_no"),
    )


def bar_counts(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars saved per requested symbol (0 when none), with the first and last bar time."""
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )
    wanted = requests.select("symbol").distinct()
    return wanted.join(per_symbol, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_bars"),
        "first_bar",
        "last_bar",
    )
