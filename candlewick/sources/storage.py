"""Writing and reading the tables that jobs keep from run to run.

A table is a folder of runs, each a Parquet folder partitioned by symbol, and of
versions. A version is one small file that names, for every run still in use,
the partitions that are current. Writing adds a run and then a version, so a
reader sees all of a write or nothing, and a write that stops part-way changes
nothing. Partitions that a run doesn't hold stay as earlier runs wrote them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import scratch_root

BY_SYMBOL = ("symbol",)
BY_MONTH = ("symbol", "month")

# Per run in use: how many partitions it wrote, and which of them are current.
Version = dict[str, dict]


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Make a file with this text in one step; false if another writer made it first."""
    jvm = spark._jvm
    fs, draft = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    never_replace = spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(hadoop_path(spark, path)[1]), never_replace)
    except Py4JJavaError as failed:
        if "FileAlreadyExistsException" in str(failed.java_exception.getClass().getName()):
            fs.delete(draft, False)
            return False
        raise
    return True


def current_version(spark: SparkSession, path: str) -> tuple[int, Version]:
    """The newest version's number and content; 0 and nothing for a table never written."""
    fs, pattern = hadoop_path(spark, f"{path}/versions/*.json")
    names = [status.getPath() for status in fs.globStatus(pattern) or []]
    if not names:
        return 0, {}
    newest = max(names, key=lambda name: name.getName())
    stream = fs.open(newest)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return int(newest.getName().removesuffix(".json")), json.loads(text)


def _partitions(spark: SparkSession, run: str, depth: int) -> list[str]:
    """Partition folders of a run, relative to it; the run itself if it has none."""
    if not depth:
        return [""]
    fs, pattern = hadoop_path(spark, run + "/*=*" * depth)
    found = [status.getPath().toString().split("/") for status in fs.globStatus(pattern) or []]
    return sorted("/".join(parts[-depth:]) for parts in found)


def _publish(spark: SparkSession, path: str, run: str, depth: int, whole_symbols: bool) -> None:
    """Make the partitions of ``run`` current in a new version."""
    written = _partitions(spark, f"{path}/data/{run}", depth)
    if not written:
        return
    symbols = {part.split("/")[0] for part in written}

    def replaced(part: str) -> bool:
        return part in written or (whole_symbols and part.split("/")[0] in symbols)

    while True:
        number, version = current_version(spark, path)
        kept = {name: old | {"current": [p for p in old["current"] if not replaced(p)]} for name, old in version.items()}
        kept = {name: old for name, old in kept.items() if old["current"]}
        new = kept | {run: {"written": len(written), "current": written}}
        if _create(spark, f"{path}/versions/{number + 1:012d}.json", json.dumps(new)):
            return


def _same_path(a: str, b: str) -> bool:
    return os.path.normpath(a.removeprefix("file:")) == os.path.normpath(b.removeprefix("file:"))


def write_partitions(df: DataFrame, path: str, partitions: Sequence[str], whole_symbols: bool = True) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` holds.

    With ``whole_symbols``, the other partitions of its symbols go as well.
    """
    run = f"run={uuid.uuid4().hex}"
    df.write.partitionBy(*partitions).parquet(f"{path}/data/{run}")
    _publish(df.sparkSession, path, run, len(partitions), whole_symbols)


def write_by_symbol(df: DataFrame, path: str, columns: list[str], input_path: str | None = None) -> None:
    """Replace the rows of every symbol that ``df`` holds in the table at ``path``.

    Rows are brought together by symbol and year first, so a symbol gets a file
    or two per year however many tasks there are, and none is left to one task.

    ``input_path`` is the table ``df`` was made from; mixing both is refused.
    """
    if input_path is not None and _same_path(input_path, path):
        raise ValueError(f"output path {path} is the input path; write to another folder")
    rows = df.select(*columns).repartition("symbol", F.year("timestamp")).sortWithinPartitions("symbol", "timestamp")
    write_partitions(rows, path, BY_SYMBOL)


def read_by_symbol(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table, with columns in schema order; no rows if it was never written."""
    paths = []
    for run, state in current_version(spark, path)[1].items():
        whole = len(state["current"]) == state["written"]
        paths += [f"{path}/data/{run}"] if whole else [f"{path}/data/{run}/{part}" for part in state["current"]]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*paths).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Replace a small report table as a whole."""
    write_partitions(df, path, ())


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back, for plans that use it several times."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
