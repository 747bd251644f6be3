"""Merkle manifest of a document collection: a digest per document, one root per source, one over all.

Every level of a tree joins 16 neighbouring digests into one. The manifest is an append log: builders take
aligned blocks of 4096 leaves and write each node when it is complete, children before their parent
(postorder). The block roots are the leaves of the next stage's blocks, so a source of any size is spread
over many builders. A node's place in its block's log follows from subtree sizes alone
(:func:`log_position`), which is how proofs find their siblings without pointers.

Documents without a source form a tree of their own. Rows that share an id are ordered by their digest.
An empty collection gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import map_arrow, staged
from wardflow.operators.ordering import global_position, position_within

ARITY, STAGE_LEVELS = 16, 3
BLOCK = ARITY ** STAGE_LEVELS
HEX = 64
PATH = "array<struct<before:string, after:string>>"


def field_text(value: Column) -> Column:
    """``-`` for null, else the value's UTF-8 byte count, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*values: Column) -> Column:
    """SHA-256 of a row's fields, as lower-case hex text."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to, by the sibling digests of ``path``."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def log_position(level: int, index: int, leaves: int) -> int:
    """Place of node ``index`` of ``level`` in the postorder log of a tree of ``leaves`` leaves.

    Up to and including the node, all levels below have completed the subtrees that its last leaf ends;
    levels above have completed only what ended before that leaf.
    """
    last = min((index + 1) * ARITY ** level, leaves)
    done = sum(-(-last // ARITY ** j) for j in range(level + 1))
    above = level + 1
    while ARITY ** above < last:
        done += (last - 1) // ARITY ** above
        above += 1
    return done - 1


def append_nodes(leaves: list[str], height: int) -> str:
    """The log of one block: its nodes' digests in order of completion, up to level ``height``."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == ARITY and level < height:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        complete(level + 1, hashlib.sha256("".join(children).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return "".join(log)


def _build(items: DataFrame, name: str) -> list[DataFrame]:
    """Append logs of all trees of ``items`` (``tree, place, size, digest, row``), one table a stage."""
    stages = []
    while True:
        height = sum((F.when(F.col("size") > ARITY ** k, 1).otherwise(0) for k in range(STAGE_LEVELS)), F.lit(0))
        blocks = items.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.first("size").alias("size"), F.first(height).alias("height"),
            F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves"),
        ).select("tree", "block", "size", "height", F.col("leaves.digest").alias("digests"),
                 F.col("leaves.row").alias("rows"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    one = batch.slice(i, 1)
                    leaves, levels = one.column("digests")[0].as_py(), one.column("height")[0].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [*(one.column(c) for c in ("tree", "block", "size", "height", "rows")),
                         pa.array([append_nodes(leaves, levels)])],
                        names=["tree", "block", "size", "height", "rows", "nodes"])

        row_type = blocks.schema["rows"].dataType.simpleString()
        log = staged(map_arrow(blocks, run, f"tree string, block long, size long, height int, "
                                            f"rows {row_type}, nodes string"), f"{name}-log{len(stages)}")
        stages.append(log)
        if not log.where(F.col("size") > BLOCK).head(1):
            return stages
        items = log.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.substring("nodes", -HEX, HEX).alias("digest"), F.struct(F.lit(None).cast("int").alias("none")).alias("row"))


def _block_paths(nodes: str, leaves: int, height: int) -> tuple[list[list[str]], list[list[str]]]:
    """Per leaf of a block, the digests before and after it and its ancestors in their runs."""
    runs = []
    for level in range(height):
        count = -(-leaves // ARITY ** level)
        digests = [nodes[HEX * p: HEX * (p + 1)] for p in (log_position(level, i, leaves) for i in range(count))]
        runs.append(["".join(digests[r: r + ARITY]) for r in range(0, count, ARITY)])
    before, after = [], []
    for i in range(leaves):
        own = [(runs[level][i // ARITY ** (level + 1)], HEX * (i // ARITY ** level % ARITY)) for level in range(height)]
        before.append([text[:at] for text, at in own])
        after.append([text[at + HEX:] for text, at in own])
    return before, after


def _paths(log: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, place, leaf, subroot, path, row`` of every leaf of one stage's log.

    ``above`` holds the path from each block's root upwards (``tree, place, subroot, path``).
    """
    a = above.select(F.col("tree").alias("_t"), F.col("place").alias("_p"), "subroot", "path")
    joined = log.join(a, (F.col("tree") == F.col("_t")) & (F.col("block") == F.col("_p"))).select(
        "tree", "block", "height", "nodes", "subroot", "path", "rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, block, height, nodes, subroot, path = (batch.column(c)[i].as_py() for c in range(6))
                rows = batch.column(6)[i].values
                size = len(rows)
                before, after = _block_paths(nodes, size, height)
                rest = [s["before"] for s in path], [s["after"] for s in path]
                for lo in range(0, size, 256):
                    some = range(lo, min(lo + 256, size))
                    steps = pa.StructArray.from_arrays(
                        [pa.array([x for j in some for x in (*side[j], *tail)], pa.string())
                         for side, tail in zip((before, after), rest)], names=["before", "after"])
                    offsets = np.arange(len(some) + 1, dtype=np.int32) * (height + len(path))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([tree] * len(some)), pa.array([block * BLOCK + j for j in some], pa.int64()),
                        pa.array([nodes[HEX * p: HEX * (p + 1)] for p in (log_position(0, j, size) for j in some)]),
                        pa.array([subroot] * len(some), pa.string()), pa.ListArray.from_arrays(offsets, steps),
                        rows.slice(lo, len(some)),
                    ], names=["tree", "place", "leaf", "subroot", "path", "row"])

    row_type = log.schema["rows"].dataType.elementType.simpleString()
    return map_arrow(joined, run, f"tree string, place long, leaf string, subroot string, path {PATH}, row {row_type}")


def _tree_paths(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Paths of all first-stage leaves; ``roots`` continues them from each tree's root (``tree, subroot, path``)."""
    found = None
    for log in reversed(stages):
        tops = log.where(F.col("size") <= BLOCK).select("tree", "block").join(roots, "tree").select(
            "tree", F.col("block").alias("place"), "subroot", "path")
        found = _paths(log, tops if found is None else tops.unionByName(
            found.select("tree", "place", "subroot", "path")))
    return found


def _roots(stages: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of every tree's root."""
    parts = [log.where(F.col("size") <= BLOCK).select("tree", F.substring("nodes", -HEX, HEX).alias("digest"))
             for log in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id",
             digest_col: str = "leaf") -> DataFrame:
    """Build the trees over ``leaves`` and return every leaf with its proof.

    Result: the columns of ``leaves`` plus ``subroot``, ``root`` and ``path``, the sibling digests from the
    leaf to the root. :func:`fold` recomputes the root from any digest claimed for the leaf.
    """
    # the group as text that sorts like it, with null first
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    rows = staged(leaves.select(F.struct(*[F.col(c) for c in leaves.columns]).alias("row"), tree.alias("tree"),
                                F.col(id_col).alias("id"), F.col(digest_col).alias("digest")), "leaves")
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    placed = position_within(rows, "tree", [F.col("id"), F.col("digest")], "place") \
        .withColumn("place", F.col("place") - 1)
    stages = _build(placed.join(sizes, "tree"), "source")
    sources = staged(global_position(_roots(stages), [F.col("tree")], "place"), "sources")
    groups = sources.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"),
                            F.lit(sources.count()).cast("long").alias("size"), "digest",
                            F.struct(F.col("tree").alias("key")).alias("row"))
    top = _build(groups, "forest")
    root = _roots(top).head()
    start = top[-1].sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("subroot"),
                                                 F.array().cast(PATH).alias("path"))
    above = _tree_paths(top, start).select(F.col("row.key").alias("tree"), F.col("leaf").alias("subroot"), "path")
    return _tree_paths(stages, staged(above, "source-paths")).select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).alias("root"), "path")


def document_leaves(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                    **claims: dict[str, Column]) -> DataFrame:
    """``doc_id, source, leaf`` of every document. Each of ``claims`` names a further digest column: that of
    the same fields after replacing the given ones."""
    return docs.select(
        F.col("doc_id"), F.col("source"), digest(*[F.col(c) for c in fields]).alias("leaf"),
        *[digest(*[changed.get(c, F.col(c)) for c in fields]).alias(name) for name, changed in claims.items()])
