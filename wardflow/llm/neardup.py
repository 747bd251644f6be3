"""Near-duplicate documents by SetSketch registers.

1. Every document's shingle set is sketched into registers: exponentially spaced, truncated minima
   of random arrival times. Registers of a union are the element-wise maximum, and two sets agree in
   a register about as often as their Jaccard similarity.
2. Documents with the same set form one class. Runs of registers (bands) put classes into buckets;
   with the default 24 bands of 4, a pair at similarity 0.8 misses every bucket with odds of 3e-6.
3. A bucket never yields all its pairs. Its most connected class is the hub, and every member is
   compared with the hub only. Members whose similarity to the hub, estimated from both register
   rows by maximum likelihood, is low meet a second hub of their own, so accidental guests do not
   hide links from each other.
4. The comparison reads both full sets and keeps their symmetric difference. Two members x and y of
   one hub differ by exactly ``diff(x) ^ diff(y)``, so links that bypass the hub are decided exactly
   from these short arrays, for members that the hub itself did not link. On request, crowded hubs, such as
   the pages of one template, are searched by shared differences, not pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.components import components
from wardflow.llm.shingles import mix, set_id, shingle_set
from wardflow.llm.tables import map_arrow, slices, staged, text_rows

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Spacing of register values: a value k stands for minima between BASE**-k and BASE**(1-k).
BASE = 1.02
_OFFSET, _TOP = 400, 65_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Estimated similarity to the hub under which a member also meets the second hub, and under which
#: it leaves the first. Jaccard distance is a metric: a partner (0.8 or more) of a member under FAR
#: is under 0.5 itself, so both meet again; NEAR adds room for the estimate's error.
FAR, NEAR = 0.3, 0.7


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row of :data:`REGISTERS` values for each non-empty hash set.

    Each element emits arrivals at random times to random registers, derived from its hash alone;
    a register keeps the earliest. Arrivals are drawn for all sets at once, and an element stops as
    soon as its clock passes the latest time that could still lower a register of its set.
    """
    count = len(sets)
    best = np.full((count, REGISTERS), np.inf)
    flat = best.reshape(-1)
    row = np.repeat(np.arange(count), [len(s) for s in sets])
    state = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    clock = np.zeros(len(state))
    while len(state):
        state = mix(state + _STEP)
        clock = clock - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        target = (mix(state ^ _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(flat, row * REGISTERS + target, clock)
        latest = best.max(1)[row] if len(row) > count else best[row].max(1)
        live = clock < latest
        state, clock, row = state[live], clock[live], row[live]
    return np.clip(np.floor(_OFFSET - np.log(best) / np.log(BASE)), 0, _TOP).astype(np.uint16)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each register row."""
    bands = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        key = mix(key * _STEP + bands[:, :, k] + np.uint64(1))
    return key.astype(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from two blocks of register rows and the set sizes.

    The counts of higher, lower and equal registers are multinomial; their odds depend on the
    similarity and the sizes. The likelihood is evaluated on a grid of similarities.
    """
    higher, lower = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - higher - lower
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None] * np.minimum(u / v, v / u)

    def odds(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = odds(u - v * grid), odds(v - u * grid)
    tiny = 1e-12
    score = (higher * np.log(up + tiny) + lower * np.log(down + tiny)
             + equal * np.log(np.maximum(1 - up - down, tiny)))
    return grid[np.arange(len(grid)), score.argmax(1)]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: shingle count, set id, registers and band keys (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                sets = [shingle_set(t, width) for t in texts[lo:hi]]
                full = [s for s in sets if len(s)]
                values = registers(full)
                keys = iter(band_keys(values))
                rows = iter(values)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(lo, hi - lo),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "node", "registers", "bands"])

    return map_arrow(docs, run, "doc_id long, n_shingles long, node long, registers binary, bands array<long>")


def with_hub(rows: DataFrame) -> DataFrame:
    """Bucket rows ``(bucket, node, weight)`` with their bucket's heaviest node as ``hub``."""
    hubs = rows.groupBy("bucket").agg(F.max(F.struct("weight", "node")).getField("node").alias("hub"))
    return rows.join(hubs, "bucket").where("node <> hub")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(node, hub, similarity)`` of distinct pairs, from their registers."""
    own = classes.select("node", F.col("registers").alias("r1"), F.col("n_shingles").alias("n1"))
    hub = classes.select(F.col("node").alias("hub"), F.col("registers").alias("r2"),
                         F.col("n_shingles").alias("n2"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            col = {name: batch.column(name) for name in batch.schema.names}
            a, b = (np.frombuffer(b"".join(col[x].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for x in ("r1", "r2"))
            near = estimate(a, b, *(col[x].to_numpy().astype(float) for x in ("n1", "n2")))
            yield pa.RecordBatch.from_arrays([col["node"], col["hub"], pa.array(near)],
                                             names=["node", "hub", "similarity"])

    return map_arrow(pairs.select("node", "hub").distinct().join(own, "node").join(hub, "hub"),
                     run, "node long, hub long, similarity double")


def buckets(classes: DataFrame) -> DataFrame:
    """``(bucket, node, weight)`` of all buckets with company, for classes ``(node, bands)``. A node
    weighs as much as its buckets have members, so the centre of a family outweighs its fringe."""
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = staged(rows.join(sizes, "bucket"), "buckets")
    weights = rows.groupBy("node").agg(F.sum("size").alias("weight"))
    return rows.join(weights, "node").select("bucket", "node", "weight")


def hub_pairs(classes: DataFrame) -> DataFrame:
    """Distinct ``(node, hub)`` pairs to compare, for classes ``(node, n_shingles, registers, bands)``.

    Any two classes that share a bucket also share a hub in the result.
    """
    rows = staged(with_hub(buckets(classes)), "hubs")
    near = staged(_estimated(rows, classes), "estimates")
    again = rows.join(near.where(F.col("similarity") < NEAR), ["node", "hub"]) \
        .select("bucket", "node", "weight")
    second = with_hub(again).select("node", "hub")
    return near.where(F.col("similarity") >= FAR).select("node", "hub").unionByName(second).distinct()


def compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full sets of ``(node, hub)`` pairs: ``node, hub, n1, n2, diff, linked``.

    ``diff`` is the sorted symmetric difference of the two sets. A text whose set is not the one
    its class stands for (a repeated document id) is passed over.
    """
    own = classes.select("node", F.col("doc_id").alias("id1"))
    hub = classes.select(F.col("node").alias("hub"), F.col("doc_id").alias("id2"))
    texts = [docs.select(F.col("doc_id").alias(f"id{k}"), F.col("text").alias(f"text{k}")) for k in (1, 2)]
    rows = pairs.join(own, "node").join(hub, "hub").join(texts[0], "id1").join(texts[1], "id2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = last_set = None
        for batch in batches:
            out: list[tuple] = []
            for node, hub, text, hub_text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if hub_text is not last and hub_text != last:
                    last, last_set = hub_text, shingle_set(hub_text, width)
                mine = shingle_set(text, width)
                if set_id(mine) != node or set_id(last_set) != hub:
                    continue
                diff = np.setxor1d(mine, last_set, assume_unique=True)
                total = len(mine) + len(last_set)
                linked = 100 * (total - len(diff)) >= percent * (total + len(diff))
                out.append((node, hub, len(mine), len(last_set), diff.view(np.int64), linked))
            columns = zip(*out) if out else [[]] * 6
            types = (pa.int64(),) * 4 + (pa.list_(pa.int64()), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             names=["node", "hub", "n1", "n2", "diff", "linked"])

    return map_arrow(rows.select("node", "hub", "text1", "text2"), run,
                     "node long, hub long, n1 long, n2 long, diff array<long>, linked boolean")


def bypassing(stars: DataFrame, roots: DataFrame, percent: int, direct: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join members of one hub which are still in different components.

    At least one end is a member that its hub did not link. These are compared with all members of the hub; if
    ``direct`` is given and a hub has more of them, as :func:`through_centre` describes.
    """
    rows = stars.join(roots, "node", "left").select(
        "hub", "node", "linked", F.col("n1").alias("n"), "diff", F.coalesce("root", "node").alias("root"))
    if direct is None:
        return _close_pairs(rows.where("not linked"), rows, ["hub"], percent)
    sizes = rows.groupBy("hub").agg(F.count(F.lit(1)).alias("members"), F.count_if(~F.col("linked")).alias("open")) \
        .where("open > 0 and members > 1")
    rows = rows.join(sizes, "hub")
    few = rows.where(F.col("open") <= direct)
    pairs = _close_pairs(few.where("not linked"), few, ["hub"], percent)
    return pairs.unionByName(through_centre(staged(rows.where(F.col("open") > direct), "crowded"), percent))


def _score(n: Column, differing: Column, percent: int) -> Column:
    """Not above 0, summed over two sets, if they are linked with that many differing elements in all."""
    return (100 + percent) * differing - (100 - percent) * n


def _close_pairs(left: DataFrame, right: DataFrame, key: list[str], percent: int) -> DataFrame:
    """Pairs of equal ``key`` in different components whose ``diff`` lists show that their sets are linked.

    The exact test is part of the join condition, after one on the lengths that rules out most pairs.
    """
    a, b = left.alias("a"), right.alias("b")
    sizes = F.size("a.diff"), F.size("b.diff")
    least = _score(F.col("a.n") + F.col("b.n"), F.abs(sizes[0] - sizes[1]), percent)
    exact = _score(F.col("a.n") + F.col("b.n"), sizes[0] + sizes[1] - 2 * F.size(F.array_intersect("a.diff", "b.diff")), percent)
    same = reduce(lambda x, y: x & y, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key])
    return a.join(b, same & (F.col("a.root") != F.col("b.root")) & (F.col("b.linked") | (F.col("a.node") < F.col("b.node")))
                  & (least <= 0) & (exact <= 0)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def through_centre(rows: DataFrame, percent: int) -> DataFrame:
    """The links of crowded hubs, without comparing all their members.

    Pages of one template are all alike, yet not linked. What most members of a hub have in common, against the
    hub, moves into a virtual centre; each member keeps only its differences from that.

    - Two members whose differences are few enough together are linked whatever these are, and then both
      are also linked with the member that is nearest to the centre. Links with that one are enough.
    - Any other two linked members share a difference. Seen in one common order, rare differences first, a
      shared one is among the first of both: a linked set can lack only so many. Only members that
      share one of these first differences are compared.
    """
    elements = rows.select("hub", "members", F.explode("diff").alias("element")).groupBy("hub", "members", "element").agg(
        F.count(F.lit(1)).alias("holders"))
    common = elements.where(2 * F.col("holders") > F.col("members")).groupBy("hub").agg(
        F.collect_list("element").alias("common"))
    moved = F.when(F.col("common").isNull(), F.col("diff")).otherwise(
        F.array_union(F.array_except("diff", "common"), F.array_except("common", "diff")))
    centred = staged(rows.join(common, "hub", "left").withColumn("diff", moved)
                     .withColumn("score", _score(F.col("n"), F.size("diff"), percent)).drop("common"), "centred")

    nearest = centred.groupBy("hub").agg(F.min(F.struct("score", "node")).alias("_m"))
    spokes = centred.join(nearest, "hub").where(
        (F.col("score") + F.col("_m.score") <= 0) & (F.col("node") != F.col("_m.node"))).select(
        F.col("node").alias("a"), F.col("_m.node").alias("b"))

    own = centred.select("hub", "node", "n", "linked", F.explode("diff").alias("element"))
    holders = own.groupBy("hub", "element").agg(F.count(F.lit(1)).alias("holders"), F.count_if(~F.col("linked")).alias("open"))
    order = Window.partitionBy("hub", "node").orderBy("holders", "element")
    first = own.join(holders, ["hub", "element"]).withColumn("place", F.row_number().over(order)).where(
        (F.col("place") <= F.floor(F.col("n") * (100 - percent) / percent) + 1) & (F.col("holders") > 1) & (F.col("open") > 0))
    a, b = first.where("not linked").alias("a"), first.alias("b")
    met = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.element") == F.col("b.element"))
                 & (F.col("a.node") != F.col("b.node"))).select("a.hub", F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct()
    left = centred.join(met, ["hub", "node"])
    right = centred.withColumn("other", F.col("node"))
    return spokes.unionByName(_close_pairs(left, right, ["hub", "other"], percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80, direct: int | None = None) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (the document is its component's smallest).
    Null and empty texts have an empty set and stay alone; a text under ``width`` words is one
    shingle. Rows with the same id and different texts are separate documents that share the id. A
    row without an id gets no component and is kept. Other columns are ignored; an empty table gives
    an empty result.

    Set ``direct`` (60, say) where thousands of pages may share a template without being near duplicates: the
    groups stay the same, but such pages are no longer compared one by one.
    """
    docs = text_rows(docs, id_col, text_col)
    signed = staged(sketches(docs, width), "sketches")
    named = signed.where("node is not null and doc_id is not null")
    least = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                      F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    classes = staged(least, "classes")
    stars = staged(compared(hub_pairs(classes), classes, docs, width, percent), "stars")
    links = stars.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    more = bypassing(stars, components(links), percent, direct)
    roots = components(links.unionByName(more))
    members = classes.select("node", "doc_id").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "node").join(labels, "node", "left") \
        .select("doc_id", "n_shingles", own.alias("component_id"),
                F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
