"""A Merkle tree over a table, with a proof for every row.

Rows become leaves, each group of rows becomes a tree and the trees' tops
become the leaves of one more tree. Runs of ``FANOUT`` neighbours share a
parent. Conditional aggregates spread a parent's children into one column per
slot: all columns joined and hashed give the parent, and leaving a child's own
column out gives its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.frames import without
from candlewick.operators.joins import join_small
from candlewick.session import scratch_root

FANOUT = 16
SLOTS = [f"_slot{i}" for i in range(FANOUT)]
# monotonically_increasing_id holds the partition above this bit and the row in it below.
PARTITION_BIT = 33

PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of ``path``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _written(df: DataFrame) -> DataFrame:
    path = scratch_root(df.sparkSession, "merkle")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with gapless numbers from 0 in ``_row``, ascending by ``order``.

    The sorted ranges are written before rows are counted, since a repeated
    range shuffle may cut them elsewhere.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _written(ranges.withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", PARTITION_BIT))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_at").bitwiseAND((1 << PARTITION_BIT) - 1)
    return join_small(rows, starts, "_part").select(*df.columns, (inside + F.col("_start")).alias("_row"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of siblings in trees that have several nodes left."""
    slots = [F.max(F.when(F.col("_pos") % FANOUT == i, F.col("_node"))).alias(name) for i, name in enumerate(SLOTS)]
    parent, count = F.floor(F.col("_pos") / FANOUT), F.ceil(F.col("_n") / FANOUT)
    return nodes.filter("_n > 1").groupBy("_tree", count.alias("_n"), parent.alias("_pos")).agg(*slots)


def _grown(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level above ``nodes``, lowest first, and each tree's top.

    A node is ``_node``, the ``_pos``-th of ``_n`` in ``_tree``; ``most`` is the largest ``_n``.
    """
    levels, tops = [], nodes.filter("_n = 1").select("_tree", "_node")
    while most > 1:
        levels.append(_written(_parents(nodes)))
        nodes = levels[-1].select("_tree", "_n", "_pos", F.sha2(F.concat_ws("", *SLOTS), 256).alias("_node"))
        tops = tops.union(nodes.filter("_n = 1").select("_tree", "_node"))
        most = -(-most // FANOUT)
    return levels, tops


def _with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``_path``, the siblings from each node's own level up.

    ``tops`` holds the path above each tree's top, and more columns to pass on.
    """
    finished = nodes.filter("_n = 1").join(tops, "_tree")
    if not levels:
        return finished
    own = [c for c in nodes.columns if c != "_tree"]
    passed = [c for c in tops.columns if c not in ("_tree", "_path")]
    parents = _with_paths(levels[0], levels[1:], tops).select(
        "_tree", F.col("_pos").alias("_parent"), F.col("_path").alias("_above"), *[F.col(c).alias(f"_of{c}") for c in SLOTS], *passed
    )
    slot = F.col("_pos") % FANOUT
    left, right = (
        F.concat_ws("", *[F.when(beside(slot, i), F.col(f"_of{name}")) for i, name in enumerate(SLOTS)])
        for beside in (lambda at, i: at > i, lambda at, i: at < i)
    )
    level = F.array(F.struct(left.alias("left"), right.alias("right")))
    below = nodes.filter("_n > 1").withColumn("_parent", F.floor(F.col("_pos") / FANOUT)).join(parents, ["_tree", "_parent"])
    below = below.select("_tree", *own, F.concat(level, "_above").alias("_path"), *passed)
    return below.unionByName(finished)


def manifest(rows: DataFrame, digest: Column, group: str, order: str) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot``, ``root`` and ``path``.

    ``digest`` makes a row's leaf, as from :func:`row_digest`. The leaves of one
    ``group`` ascend by ``order`` and lead to its subroot; the subroots ascend
    by group, null first, and lead to the root. ``path`` holds a leaf's siblings
    on the left and right of every level up to the root, for :func:`folded` and
    :func:`proof_digest`.

    All columns of ``rows`` travel along, so pass ids and digests and leave long
    texts out. Rows with a null order come first. Repeated rows are leaves of
    their own; rows of equal order ascend by leaf. An empty table gives no rows.
    Columns that already have one of the new names are replaced.
    """
    kept = without(rows, ["leaf", "subroot", "root", "path"])
    # A null group sorts before an empty text.
    key = F.coalesce(F.concat(F.lit("1"), F.col(f"`{group}`").cast("string")), F.lit("0"))
    leaves = _written(rows.select(
        F.struct(*kept).alias("_kept"), key.alias("_group"), F.col(f"`{order}`").alias("_order"), digest.alias("_node")
    ))
    # Equal rows may fill more than one range.
    leaves = _numbered(leaves.withColumn("_tie", F.monotonically_increasing_id()), ["_group", "_order", "_node", "_tie"])
    groups = _written(leaves.groupBy("_group").agg(F.min("_row").alias("_tree"), F.count(F.lit(1)).alias("_n")))
    most, trees = groups.agg(F.max("_n"), F.count(F.lit(1))).first()
    leaves = join_small(leaves, groups, "_group").select(
        "_kept", "_tree", "_n", (F.col("_row") - F.col("_tree")).alias("_pos"), "_node"
    )
    levels, subroots = _grown(leaves, most or 0)

    subroots = _numbered(subroots, ["_tree"]).select(
        F.col("_tree").alias("_of"), F.lit(0).alias("_tree"), F.lit(trees).alias("_n"), F.col("_row").alias("_pos"), "_node"
    )
    upper, top = _grown(subroots, trees)
    top = top.select("_tree", F.array().cast(PATH).alias("_path"), F.col("_node").alias("_root"))
    tops = _with_paths(subroots, upper, top).select(
        F.col("_of").alias("_tree"), "_path", F.col("_node").alias("_subroot"), "_root"
    )
    found = _with_paths(leaves, levels, tops)
    return found.select(*[F.col(f"_kept.`{c}`") for c in rows.select(*kept).columns], *[
        F.col(made).alias(name) for made, name in (("_node", "leaf"), ("_subroot", "subroot"), ("_root", "root"), ("_path", "path"))
    ])
