"""Monthly kline archives: which files are wanted, their lines, and typed fields.

Archives are ZIP files landed in storage, one per symbol, interval and month,
whose first member is a headerless CSV of bars. They arrive as a binary-file
listing ``(path, modification_time, length, content)``, as produced by
``spark.read.format("binaryFile")`` or stored in a table.
"""

from __future__ import annotations

import io
import itertools
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal, parse_integer
from candlewick.schemas import KLINE_FIELDS, PRICE_FIELDS

# Where the exchange publishes monthly spot klines, and the months a history request covers.
ARCHIVE_BASE = "/landing/spot/monthly/klines"
HISTORY_YEARS = (2023, 2024)
HISTORY_MONTHS = tuple(range(1, 13))

# Open times at or above this are not epoch milliseconds (microsecond epochs are).
MAX_EPOCH_MS = 10**13

SCAN_SCHEMA = "path string, line_no bigint, line string"

# Lines handed to Spark per Arrow batch while unzipping one archive.
SCAN_BATCH_LINES = 65_536

# Archives that one task unzips, about; a Python worker holds those of its task at once.
ARCHIVES_PER_TASK = 16

# Bytes decompressed at once while an archive is tested.
CHUNK_BYTES = 1 << 20

# What reading bytes that are not a whole, plain ZIP raises: damaged structures and sizes, unknown methods, a
# password. Anything else, such as a lack of memory, fails the task.
BAD_ZIP = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError, struct.error,
    ValueError, RuntimeError, OSError,
)


def archive_manifest(
    requests: DataFrame,
    years: Sequence[int] = HISTORY_YEARS,
    months: Sequence[int] = HISTORY_MONTHS,
    base: str = ARCHIVE_BASE,
) -> DataFrame:
    """The archive path expected for every distinct (symbol, interval) request,
    year and month: ``{base}/{S}/{I}/{S}-{I}-{YYYY}-{MM}.zip``.

    Symbol and interval are used exactly as written.
    """
    calendar = F.array(
        *[F.struct(F.lit(int(y)).alias("year"), F.lit(int(m)).alias("month")) for y in years for m in months]
    )
    manifest = (
        requests.select("symbol", "interval")
        .distinct()
        .withColumn("_ym", F.explode(calendar))
        .select("symbol", "interval", F.col("_ym.year").alias("year"), F.col("_ym.month").alias("month"))
    )
    path = F.format_string(
        "%s/%s/%s/%s-%s-%04d-%02d.zip",
        F.lit(base.rstrip("/")),
        "symbol",
        "interval",
        "symbol",
        "interval",
        "year",
        "month",
    )
    return manifest.withColumn("path", path)


def requested_archives(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archives whose path is in the manifest, with the request they answer.

    The manifest has one row per requested month, so it is broadcast only when
    its row count is small; otherwise the join shuffles the manifest and the
    archives' paths.
    """
    from candlewick.operators.joins import join_small

    return join_small(archives, manifest, on="path", how="inner")


def _is_readable(content: bytes) -> bool:
    """Whether the bytes are a ZIP whose first member can be read to its end."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(archive.infolist()[0]) as member:
            while member.read(CHUNK_BYTES):
                pass
    except (*BAD_ZIP, IndexError):
        return False
    return True


def _first_member_lines(content: bytes) -> Iterator[str]:
    """Lines of the first member of a readable ZIP, decompressed as they are taken."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(archive.infolist()[0]) as member:
        for line in io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="\n"):
            yield line.removesuffix("\n").removesuffix("\r")


def _unzip(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            if not _is_readable(content):
                yield pd.DataFrame({"path": [path], "line_no": [0], "line": [None]})
                continue
            start = 1
            for chunk in itertools.batched(_first_member_lines(content), SCAN_BATCH_LINES):
                yield pd.DataFrame({"path": path, "line_no": range(start, start + len(chunk)), "line": chunk})
                start += len(chunk)


# Executors unzip with the functions above; ship them by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_zipped_klines(archives: DataFrame) -> DataFrame:
    """One row per line of each archive's first member: ``(path, line_no, line)``.

    Lines are numbered from 1 in file order, without their LF or CRLF ending;
    a final line ending starts no extra line and an empty member gives no
    rows. A file that is not a readable ZIP gives one row with line_no 0 and a
    null line. Unzipping runs on the executors, one archive at a time and a
    bounded piece at a time; an archive is first read through, so that a
    damaged end leaves no lines behind. The archives are dealt out first, since
    a table of them may be a single file that only one task can read.
    """
    files, cores = archives.select("path").count(), archives.sparkSession.sparkContext.defaultParallelism
    tasks = max(files // ARCHIVES_PER_TASK, min(files, cores), 1)
    return archives.select("path", "content").repartition(tasks, "path").mapInPandas(_unzip, SCAN_SCHEMA)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into the twelve kline fields, typed, with a ``bad`` flag.

    open_time and number_of_trades are integers; open, high, low, close,
    volume and taker_buy_base decimals; the other four stay text. Empty or
    mistyped fields are null. ``bad`` marks a line without exactly 12 fields,
    without integer open_time or trade count, or with a non-empty numeric
    field that is not a decimal number.
    """
    parts = F.split(F.col("line"), ",", -1)
    field = {name: F.get(parts, i) for i, name in enumerate(KLINE_FIELDS)}
    typed = {
        "open_time": parse_integer(field["open_time"]),
        "number_of_trades": parse_integer(field["number_of_trades"]),
    }
    for name in PRICE_FIELDS:
        typed[name] = parse_decimal(field[name])
    for name in ("close_time", "quote_asset_volume", "taker_buy_quote", "ignore"):
        typed[name] = F.when(field[name] != "", field[name])
    bad_number = F.lit(False)
    for name in PRICE_FIELDS:
        bad_number = bad_number | ((field[name] != "") & ~field[name].rlike(DECIMAL_PATTERN))
    bad = (
        (F.size(parts) != len(KLINE_FIELDS))
        | ~F.coalesce(field["open_time"].rlike(INTEGER_PATTERN), F.lit(False))
        | ~F.coalesce(field["number_of_trades"].rlike(INTEGER_PATTERN), F.lit(False))
        | F.coalesce(bad_number, F.lit(True))
        | typed["open_time"].isNull()
        | typed["number_of_trades"].isNull()
    )
    return lines.select(
        *[c for c in lines.columns if c not in KLINE_FIELDS and c != "bad"],
        *[typed[name].alias(name) for name in KLINE_FIELDS],
        bad.alias("bad"),
    )


def parse_kline_csv(lines: DataFrame) -> DataFrame:
    """:func:`parse_fields` of the scanned rows that hold a line."""
    return parse_fields(lines.filter(F.col("line").isNotNull())).select(
        "path", "line_no", *KLINE_FIELDS, "bad"
    )


def usable_line() -> Column:
    """A parsed line that ingest accepts: well formed, open time in epoch milliseconds."""
    return ~F.col("bad") & (F.col("open_time") < F.lit(MAX_EPOCH_MS))
