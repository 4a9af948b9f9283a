"""History jobs: landed archives to bar, feature and labelled tables.

Each stage writes its table, partitioned by symbol, and the next stage reads
it back, so a failure re-runs one stage rather than the whole lineage. Writes
replace only the symbols that have usable data in this run; other symbols keep
their earlier rows. Running a job twice on the same input gives the same
tables.

The status table is written last. It holds every archive's modification time
and length, so a later refresh unzips only the symbols whose files have changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.indicators import feature_table
from candlewick.operators.ingest import STATUS_LOADED, archive_status, bar_counts, dedupe_bars, parsed_scan, union_months
from candlewick.operators.labels import triple_barrier_labels
from candlewick.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    FEATURE_COLUMNS,
    LABELLED_COLUMNS,
    STATUS_SCHEMA,
    feature_schema,
    labelled_schema,
)
from candlewick.sources.archives import archive_manifest, requested_archives, scan_zipped_klines
from candlewick.sources.storage import read_by_symbol, saved, write_by_symbol, write_table


@dataclass(frozen=True)
class HistoryTables:
    """Folders of the tables a history job writes under one root."""

    root: str

    @property
    def bars(self) -> str:
        return f"{self.root}/bars"

    @property
    def status(self) -> str:
        return f"{self.root}/archive_status"

    @property
    def counts(self) -> str:
        return f"{self.root}/bar_counts"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def labels(self) -> str:
        return f"{self.root}/labels"


def read_status(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The status of every requested month, as the last run found it."""
    return read_by_symbol(spark, tables.status, STATUS_SCHEMA)


def _loaded_symbols(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    return read_status(spark, tables).filter(F.col("status") == STATUS_LOADED).select("symbol").distinct()


def _read_loaded(spark: SparkSession, tables: HistoryTables, path: str, schema: T.StructType) -> DataFrame:
    return read_by_symbol(spark, path, schema).join(_loaded_symbols(spark, tables), "symbol", "left_semi")


def read_bars(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The bars of every symbol with a usable month, as the last run wrote them."""
    return _read_loaded(spark, tables, tables.bars, BAR_SCHEMA)


def read_features(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The feature rows of every symbol with a usable month, as the last run wrote them."""
    return _read_loaded(spark, tables, tables.features, feature_schema())


def read_labels(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The labelled rows of every symbol with a usable month, as the last run wrote them."""
    return _read_loaded(spark, tables, tables.labels, labelled_schema())


def changed_symbols(manifest: DataFrame, archives: DataFrame, status: DataFrame) -> DataFrame:
    """Symbols with an archive that came, went or was written again since ``status`` was taken."""
    now = archives.select("path", F.col("modification_time").alias("_time"), F.col("length").alias("_length"))
    seen = status.select("path", "modification_time", "length", F.lit(True).alias("_seen"))
    months = manifest.select("symbol", "path").join(now, "path", "left").join(seen, "path", "left")
    same = F.col("_seen") & F.col("_time").eqNullSafe(F.col("modification_time")) & F.col("_length").eqNullSafe(F.col("length"))
    return months.filter(~F.coalesce(same, F.lit(False))).select("symbol").distinct()


def _load(spark: SparkSession, requests: DataFrame, archives: DataFrame, tables: HistoryTables) -> None:
    """Unzip the archives of ``requests`` and replace these symbols' bars and status."""
    manifest = archive_manifest(requests)
    wanted = requested_archives(archives.select("path", "content"), manifest.select("path"))
    scan = saved(parsed_scan(scan_zipped_klines(wanted)), "lines")
    lengths = archives.select("path", "length")
    status = saved(archive_status(manifest, archives, scan).join(lengths, "path", "left"), "status")
    write_by_symbol(dedupe_bars(union_months(status, scan)), tables.bars, BAR_COLUMNS)
    others = read_status(spark, tables).join(requests.select("symbol"), "symbol", "left_anti")
    write_table(others.unionByName(status), tables.status)


def _report(spark: SparkSession, requests: DataFrame, tables: HistoryTables) -> DataFrame:
    """Write the bar counts and return the requested symbols' bars."""
    requested = _loaded_symbols(spark, tables).join(requests.select("symbol"), "symbol", "left_semi")
    bars = read_by_symbol(spark, tables.bars, BAR_SCHEMA).join(requested, "symbol", "left_semi")
    write_table(bar_counts(requests, bars), tables.counts)
    return bars


def ingest_history(
    spark: SparkSession,
    requests: DataFrame,
    archives: DataFrame,
    root: str,
) -> DataFrame:
    """Ingest the requested months into ``{root}/bars`` and return their bars.

    Also writes ``{root}/archive_status`` (one status per requested month) and
    ``{root}/bar_counts`` (bars saved per requested symbol, zero included).
    Symbols without a usable month keep whatever the bar table held before.
    """
    tables = HistoryTables(root)
    _load(spark, requests, archives, tables)
    return _report(spark, requests, tables)


def refresh_history(
    spark: SparkSession,
    requests: DataFrame,
    archives: DataFrame,
    root: str,
) -> DataFrame:
    """Bring the tables under ``root`` up to the archives present now.

    Rows and tables equal those of :func:`ingest_history`, but only symbols with
    an archive that has changed since the last run are unzipped and rewritten. A
    run stopped part-way leaves the old tables in place, and the next one does
    its work.
    """
    tables = HistoryTables(root)
    changed = saved(changed_symbols(archive_manifest(requests), archives, read_status(spark, tables)), "changed")
    if not changed.isEmpty():
        _load(spark, requests.join(changed, "symbol", "left_semi"), archives, tables)
    return _report(spark, requests, tables)


def build_features(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Compute the feature table from the bar table of this run's symbols and write it."""
    features = feature_table(read_bars(spark, tables))
    write_by_symbol(features, tables.features, FEATURE_COLUMNS, input_path=tables.bars)
    return read_features(spark, tables)


def build_labels(spark: SparkSession, tables: HistoryTables, labels_path: str | None = None) -> DataFrame:
    """Label the feature table of this run's symbols into a separate folder."""
    out = labels_path or tables.labels
    labels = triple_barrier_labels(read_features(spark, tables))
    write_by_symbol(labels, out, LABELLED_COLUMNS, input_path=tables.features)
    return _read_loaded(spark, tables, out, labelled_schema())


def history_to_labels(
    spark: SparkSession,
    requests: DataFrame,
    archives: DataFrame,
    root: str,
) -> DataFrame:
    """Ingest, indicators and labels as one job; every stage's table is written
    under ``root`` and the labelled rows of this run's symbols are returned."""
    tables = HistoryTables(root)
    ingest_history(spark, requests, archives, root)
    build_features(spark, tables)
    return build_labels(spark, tables)
