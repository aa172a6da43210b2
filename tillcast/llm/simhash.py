"""Near copies by 64-bit fingerprints: every pair that differs in few bits, without comparing all pairs.

A bit of a fingerprint is set if it is set in over half of the hashes of the
text's word n-grams, repeats included, so texts with mostly equal n-grams have
fingerprints that differ in few bits.

Pairs are found through tables of Hamming distances to reference fingerprints,
the pivots. Two fingerprints within ``radius`` bits have distances to any pivot
that differ by ``radius`` at most, so pairs with a larger difference at one pivot
are discarded unseen:

1. Pivots are arranged in a tree. Each one parts the fingerprints that reach it
   into nearer and farther ones; those near the cut go both ways, so that each
   pair that may be linked stays together somewhere. A bounded sample of the
   fingerprints decides which pivots and cuts are used. It only changes how even
   the cells are, never which links are found.
2. Within a cell, fingerprints are sorted by their distance to one more pivot,
   and each is compared only with those that are within ``radius`` of it there.
3. Cells that no pivot can part are cut into blocks, and all pairs of blocks are
   compared. A cell returns one link for each fingerprint, not all pairs.

Cases: a text with fewer words than an n-gram has its whole word sequence as the
only one; null, empty and blank texts have fingerprint zero, which is linked like
any other. Equal texts have equal fingerprints. Ids may be null or repeated: such
rows are all returned, and a null id never names a group that has another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, read_documents, settled, ship_package
from tillcast.llm.components import components

# Parting cells further saves few comparisons, but copies every fingerprint near a cut.
CELL = 32768
BLOCK = 65536
PAIRS_AT_ONCE = 1 << 21
SAMPLE = 1 << 16
PIVOTS_TRIED = 12
MANY_COPIES = 10_000

# The bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of one text, as an unsigned number."""
    import xxhash

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = [e + i for i, e in enumerate(accumulate(map(len, parts)))]
    starts = [0] + [e + 1 for e in ends]
    grams = zip(starts, ends[words - 1:] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in grams], np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the fingerprint of its text, as a long with the same bits."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), describe, "doc_id long, print long")


class PivotTree(NamedTuple):
    """Inner nodes part fingerprints at ``cut`` bits from their pivot; a node without children is a cell."""

    pivot: np.ndarray
    cut: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def cells(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """The cells of all fingerprints, and which one each entry is of."""
        which, node, found = np.arange(len(prints)), np.zeros(len(prints), np.int64), []
        while len(which):
            inner = self.near[node] > 0
            found.append((node[~inner], which[~inner]))
            which, node = which[inner], node[inner]
            distance = np.bitwise_count(prints[which] ^ self.pivot[node])
            near, far = distance <= self.cut[node], distance > self.cut[node].astype(np.int64) - radius
            which, node = np.concatenate([which[near], which[far]]), np.concatenate([self.near[node[near]], self.far[node[far]]])
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def pivot_tree(sample: np.ndarray, total: int, radius: int, cell: int = CELL) -> PivotTree:
    """Pivots and cuts that part ``total`` fingerprints like those of ``sample`` into cells of about ``cell``."""
    random = np.random.default_rng(7)
    pivot, cut, near, far = [0], [0], [0], [0]
    open_nodes = [(0, sample)]
    while open_nodes:
        node, here = open_nodes.pop()
        if len(here) * total <= cell * len(sample) or len(here) < 16:
            continue
        tried = np.concatenate([random.choice(here, PIVOTS_TRIED // 2), random.integers(0, 1 << 64, PIVOTS_TRIED // 2, np.uint64)])
        distance = np.bitwise_count(here[None, :] ^ tried[:, None])
        upto = np.stack([np.bincount(d, minlength=65)[:65] for d in distance]).cumsum(axis=1)
        after = len(here) - np.concatenate([np.zeros((len(tried), radius), np.int64), upto[:, :65 - radius]], axis=1)
        # What comparing the pairs of both sides costs.
        cost = upto.astype(float) ** 2 + after.astype(float) ** 2
        best, at = np.unravel_index(cost.argmin(), cost.shape)
        if cost[best, at] > 0.97 * len(here) ** 2:
            continue
        pivot[node], cut[node], near[node], far[node] = int(tried[best]), int(at), len(pivot), len(pivot) + 1
        for side in (here[distance[best] <= at], here[distance[best] > at - radius]):
            open_nodes.append((len(pivot), side))
            pivot.append(0), cut.append(0), near.append(0), far.append(0)
    return PivotTree(np.array(pivot, np.uint64), np.array(cut), np.array(near), np.array(far))


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b in ``root``, which maps every member to the smallest of its group."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(root, a, b)
        while not np.array_equal(root[root], root):
            root[:] = root[root]


def cell_links(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """The smallest member of each fingerprint's group, by links among these. With two groups, only links across count."""
    pivot = prints[0]
    distance = np.bitwise_count(prints ^ pivot).astype(np.int64)
    order = np.lexsort((prints, distance))
    prints, group, distance = prints[order], group[order], distance[order]
    root = np.arange(len(prints))
    one_group = (group == group[0]).all()
    step = max(1, PAIRS_AT_ONCE // len(prints))
    for start in range(0, len(prints), step):
        stop = min(start + step, len(prints))
        end = np.searchsorted(distance, distance[stop - 1] + radius, "right")
        near = np.bitwise_count(prints[start:stop, None] ^ prints[None, start:end]) <= radius
        if not one_group:
            near &= group[start:stop, None] != group[None, start:end]
        a, b = np.nonzero(near)
        ahead = b > a
        join_groups(root, a[ahead] + start, b[ahead] + start)
    least = np.empty_like(order)
    least[order] = order[root]
    return least


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """node, root: each fingerprint that links to others, and the smallest one it leads to. ``prints`` holds each once."""
    spark = prints.sparkSession
    total = prints.count()
    share = SAMPLE / max(total, SAMPLE)
    chosen = prints.where(F.abs(F.xxhash64(F.lit(5), "print") / 2.0 ** 63) < share)
    tree = pivot_tree(np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64), total, radius)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch.column("print").to_numpy()
            cell, which = tree.cells(mine.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(mine[which])], names=["cell", "print"])

    placed = settled(map_arrow(prints, place, "cell long, print long"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    large = F.broadcast(sizes.where("parts > 1"))  # at most one row for each BLOCK fingerprints placed
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64(F.lit(9), "print"), parts).alias("part")
    blocks = (placed.join(large, "cell", "left").select("cell", "print", own, F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
              .select("cell", "print", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))

    def compare(rows: pa.Table) -> pa.Table:
        mine = rows.column("print").to_numpy()
        least = cell_links(mine.view(np.uint64), rows.column("part").to_numpy(), radius)
        linked = np.flatnonzero(least != np.arange(len(mine)))
        return pa.table({"a": mine[linked], "b": mine[least[linked]]})

    ship_package(spark)
    return components(blocks.groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long"))


def near_prints(docs: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id: the smallest doc_id that links lead to."""
    rows = settled(fingerprints(docs, words))
    prints = settled(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    links = linked_prints(prints.select("print"), radius)
    rooted = settled(prints.join(links, F.col("print") == F.col("node"), "left").select(
        "print", "first", "copies", F.coalesce("root", "print").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = settled(rooted.join(least, "root").select("print", "copies", "component_id"))
    # Fingerprints with many copies are few, so they needn't meet their rows in one task.
    common = F.broadcast(named.where(F.col("copies") > MANY_COPIES).select("print", F.lit(True).alias("common"), F.col("component_id").alias("known")))
    spread = F.when(F.col("common"), 1 + F.pmod(F.xxhash64("doc_id"), F.lit(1024))).otherwise(0)
    rest = named.where(F.col("copies") <= MANY_COPIES).select("print", F.lit(0).cast("long").alias("salt"), "component_id")
    found = rows.join(common, "print", "left").withColumn("salt", spread.cast("long")).join(rest, ["print", "salt"], "left")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.coalesce("component_id", "known").alias("component_id"))


def near_print_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word sequences differ in three bits or fewer."""
    return near_prints(read_documents(spark, sf_dir), words=3)
