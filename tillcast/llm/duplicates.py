"""Near copies among whole texts: all pairs of similar n-gram sets, without comparing all pairs.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold. The overlaps are entries of the product of the sparse
document-by-n-gram matrix with its transpose, and only small blocks of it are
ever computed:

1. A document that shares too few of its n-grams with all others together is
   linked with none. Equal sets are one document from here on.
2. Sets of sizes ``a`` and ``b`` that reach the threshold ``t`` differ in at most
   ``(1 - t) / (1 + t) * (a + b)`` n-grams. The n-grams are dealt into more column
   blocks than that by their hash, so linked sets agree on a whole block. Only
   documents with an equal block meet; common passages alone don't make them.
3. Documents that meet, directly or through others, form a block of rows. In it,
   the overlaps of each row are counted through the lists of documents that hold
   its n-grams, and pairs below the bound that their sizes set are discarded.
   Only sets of similar size are compared, and a block of rows that is too
   large for a task is split, and all pairs of its parts are compared.

What leaves a task is one link for each document, not all pairs. The result is
exact but for hash collisions of 64-bit numbers.

Cases: a text with fewer words than an n-gram has its whole word sequence as the
only one; null, empty and blank texts have none and are linked with nothing;
equal texts are always linked. Ids may be null or repeated: every row is numbered
first, and links and removal go by that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, read_documents, settled, ship_package
from tillcast.llm.components import components
from tillcast.llm.words import mix, starts_of, text_slices, word_hashes, words_of
from tillcast.operators.sizing import broadcast_if_small
from tillcast.session import new_run_dir

ROWS = 4096
LINK_ROWS = 1 << 21


class Likeness(NamedTuple):
    """Word n-grams of ``words`` words; linked when ``part`` / ``whole`` of the union is shared."""

    words: int = 5
    part: int = 8
    whole: int = 10


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different word n-grams, one text after the other, and where each text's begin."""
    words = words_of(pc.ascii_lower(texts))
    known = word_hashes(words.distinct)
    hashes = known[words.code] if len(words.code) else np.zeros(0, np.uint64)
    starts = starts_of(words.row, len(texts))
    last = max(0, len(hashes) - n + 1)
    grams = np.full(last, n, np.uint64)
    for i in range(n):
        grams = mix(grams + hashes[i:i + last])
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                one = mix(one + hashes[i:i + 1])
            sets.append(one)
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), ends


class Scheme(NamedTuple):
    """Column blocks for pairs whose larger set has a size from ``low`` to below ``high``."""

    low: int
    high: int
    differ: int
    blocks: int


@lru_cache
def scheme(number: int, like: Likeness) -> Scheme:
    low = 1
    for _ in range(number):
        low = max(low + 1, ceil(low * 1.5))
    high = max(low + 1, ceil(low * 1.5))
    differ = 2 * (high - 1) * (like.whole - like.part) // (like.whole + like.part)
    smallest = low * like.part / like.whole
    empty = (differ + 1) * exp(-smallest / (differ + 1))
    return Scheme(low, high, differ, differ + 2 + ceil(empty + 4 * sqrt(empty)))


def block_signatures(grams: np.ndarray, number: int, like: Likeness) -> np.ndarray:
    """A hash of each column block of a set. Empty blocks count only if they might be all that two sets agree on."""
    s = scheme(number, like)
    if s.differ == 0:
        return np.zeros(0, np.uint64)
    block = (grams >> np.uint64(17)) % np.uint64(s.blocks)
    order = np.argsort(block, kind="stable")
    ranked = block[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    filled = ranked[first]
    sums = np.add.reduceat(mix(grams[order]), first)
    if len(filled) <= s.differ:
        missing = np.setdiff1d(np.arange(s.blocks, dtype=np.uint64), filled)
        filled, sums = np.concatenate([filled, missing]), np.concatenate([sums, np.zeros(len(missing), np.uint64)])
    return mix(sums + mix(filled + np.uint64((number + 1) << 40)))


def _schemes_of(size: int, like: Likeness) -> list[int]:
    number = 0
    while scheme(number, like).high <= size:
        number += 1
    reaches = size * like.whole // like.part >= scheme(number, like).high
    return [number, number + 1] if reaches else [number]


def can_link(docs: DataFrame, like: Likeness) -> DataFrame:
    """row_id of the texts that share enough of their n-grams with any others, whichever, to be linked at all.

    N-grams go to their range of hashes as 32-bit numbers, and what comes back
    is how many of each text's are found elsewhere too. Chance matches only let
    more texts pass.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in text_slices(batches, "text"):
            grams, ends = ngram_sets(texts, like.words)
            row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends))
            to = (grams >> np.uint64(32)) % np.uint64(ranges)
            order = np.argsort(to.astype(np.int32), kind="stable")
            cut = np.searchsorted(to[order], np.arange(1, ranges, dtype=np.uint64))
            short = np.split(grams[order].astype(np.uint32), cut)
            counts = [np.bincount(r, minlength=len(texts)).astype(np.uint32) for r in np.split(row[order], cut)]
            ids = [batch.column("row_id").cast(pa.int64()).to_pylist()] + [None] * (ranges - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(ranges, dtype=np.int32)), pa.array([number] * ranges, pa.int64()),
                 pa.array(ids, pa.list_(pa.int64())), pa.array([c.tobytes() for c in counts], pa.binary()),
                 pa.array([g.tobytes() for g in short], pa.binary())],
                names=["range", "slice", "ids", "counts", "grams"])
            number += 1

    def find(rows: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(rows.column("grams").to_pylist()), np.uint32)
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        shared, at, found = times[which] > 1, 0, []
        for data in rows.column("counts").to_pylist():
            counts = np.frombuffer(data, np.uint32).astype(np.int64)
            row = np.repeat(np.arange(len(counts)), counts)
            here = np.bincount(row, shared[at:at + len(row)], len(counts)).astype(np.uint32)
            found.append(np.stack([counts.astype(np.uint32), here]).tobytes())
            at += len(row)
        return pa.table({"slice": rows.column("slice"), "ids": rows.column("ids"), "found": pa.array(found, pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        ids = np.array(next(x for x in rows.column("ids").to_pylist() if x is not None), np.int64)
        size, shared = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in rows.column("found").to_pylist()).reshape(2, -1)
        return pa.table({"row_id": ids[(size > 0) & (like.whole * shared >= like.part * size)]})

    dealt = map_arrow(docs.select("row_id", "text"), deal,
                      "range int, slice long, ids array<long>, counts binary, grams binary")
    return (dealt.groupBy("range").applyInArrow(find, "slice long, ids array<long>, found binary")
            .groupBy("slice").applyInArrow(gather, "row_id long"))


def set_table(docs: DataFrame, like: Likeness) -> DataFrame:
    """row_id, size and hashes of each text's set; signatures for the first text of a task with that set, if it can link."""
    some = settled(can_link(docs, like)).select(F.col("row_id").alias("id")).distinct()
    rows = docs.select("row_id", "text").join(broadcast_if_small(some), F.col("row_id") == F.col("id"), "left")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in text_slices(batches, "text"):
            grams, ends = ngram_sets(texts, like.words)
            keys, signatures = np.zeros((2, len(texts)), np.uint64), []
            near = batch.column("near").to_pylist()
            for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                mine = grams[a:b]
                keys[0, k], keys[1, k] = mix(mine).sum(), mix(mine ^ np.uint64(0x5555555555555555)).sum()
                key = (keys[0, k], keys[1, k])
                if near[k] and key not in seen:
                    seen.add(key)
                    signatures.append(np.concatenate(
                        [block_signatures(mine, s, like) for s in _schemes_of(b - a, like)]).view(np.int64))
                else:
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(np.diff(ends)), pa.array(keys[0].view(np.int64)),
                 pa.array(keys[1].view(np.int64)), pa.array(signatures, pa.list_(pa.int64()))],
                names=["row_id", "size", "key", "key2", "signatures"])

    return map_arrow(rows.select("row_id", "text", F.col("id").isNotNull().alias("near")), describe,
                     "row_id long, size long, key long, key2 long, signatures array<long>")


def _meetings(sets: DataFrame) -> DataFrame:
    """Edges (a, b) between sets with an equal signature: each to one of them."""
    pairs = sets.select("key", F.explode("signatures").alias("signature"))
    number = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 pairs.count() // LINK_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        waiting: list[np.ndarray] = []

        def merge() -> pa.RecordBatch:
            nonlocal held
            signature, key = np.concatenate([held, *waiting], axis=1)
            waiting.clear()
            order = np.argsort(signature, kind="stable")
            signature, key = signature[order], key[order]
            new = np.concatenate([[True], signature[1:] != signature[:-1]])[:len(signature)]
            first = np.flatnonzero(new)
            hub = key[first][np.cumsum(new) - 1] if len(key) else key
            held = np.stack([signature[first], key[first]])
            edges = np.unique(np.stack([key, hub])[:, key != hub], axis=1)
            return pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])

        for batch in batches:
            waiting.append(np.stack([batch.column("signature").to_numpy(), batch.column("key").to_numpy()]))
            if sum(w.shape[1] for w in waiting) > LINK_ROWS:
                yield merge()
        yield merge()

    return map_arrow(pairs.repartition(number, "signature"), link, "a long, b long")


def _links(rows: pa.Table, like: Likeness) -> pa.Table:
    """Each document with the smallest one that it is linked to through documents of this block of rows."""
    rows = rows.sort_by("row_id")
    lists = rows.column("grams").combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(size)), size)
    _, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders = row[order]
    begin = np.searchsorted(column[order], np.arange(int(column.max(initial=0)) + 2))
    ends = np.cumsum(size)
    group = np.arange(len(size))
    for k in range(len(size)):
        mine = column[ends[k] - size[k]:ends[k]]
        mine = mine[begin[mine + 1] - begin[mine] > 1]
        if len(mine) == 0:
            continue
        overlap = np.bincount(np.concatenate([holders[begin[c]:begin[c + 1]] for c in mine.tolist()]),
                              minlength=len(size))
        near = np.flatnonzero(like.whole * overlap >= like.part * (size[k] + size - overlap))
        groups = np.unique(group[near])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    ids = rows.column("row_id").to_numpy()
    linked = np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def linked_rows(docs: DataFrame, like: Likeness) -> DataFrame:
    """row_id, size of its n-gram set, and root: the smallest row_id that links lead to. Row ids are unique whole numbers."""
    sets = settled(set_table(docs, like))
    equal = ["size", "key", "key2"]
    first = settled(sets.where("size > 0").groupBy(*equal).agg(F.min("row_id").alias("first")))
    met = components(_meetings(sets))
    met = settled(met.union(met.select("root", "root").distinct()))
    # Linked sets have sizes in the same band or in adjacent ones, so each band is compared with the one below it.
    band = F.floor(F.log(F.col("size").cast("double")) / log(like.whole / like.part)).cast("int")
    placed = first.join(met, first["key"] == met["node"]).select(
        F.col("first").alias("id"), "root", F.explode(F.array(band, band + 1)).alias("band"))
    counts = placed.groupBy("root", "band").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(
        "root", "band", F.ceil(F.col("rows") / ROWS).cast("int").alias("parts"))
    placed = settled(placed.join(counts, ["root", "band"]).groupBy("id", "root").agg(
        F.collect_list(F.struct("band", "parts")).alias("bands")))
    texts = docs.select("row_id", "text").join(broadcast_if_small(placed), F.col("row_id") == F.col("id"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches, "text"):
            grams, ends = ngram_sets(part, like.words)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("root"), batch.column("bands"), lists],
                                             names=["row_id", "root", "bands", "grams"])

    own = F.pmod(F.xxhash64("row_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (map_arrow(texts.select("row_id", "root", "bands", "text"), shingle,
                        "row_id long, root long, bands array<struct<band: int, parts: int>>, grams array<long>")
              .select("row_id", "root", "grams", F.inline("bands"))
              .select("row_id", "root", "band", "grams", own.alias("own"), other.alias("other"))
              .select("row_id", "root", "band", "grams", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    ship_package(docs.sparkSession)
    found = blocks.groupBy("root", "band", "i", "j").applyInArrow(lambda rows: _links(rows, like), "a long, b long")
    links = components(found).toDF("a", "b")
    roots = first.join(links, F.col("first") == F.col("a"), "left").select(
        *equal, F.coalesce("b", "first").alias("root"))
    return sets.select("row_id", *equal).join(roots, equal, "left").select(
        "row_id", "size", F.coalesce("root", "row_id").alias("root"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row_id of their own each, written to shared storage so that it never changes."""
    path = new_run_dir(docs.sparkSession, "numbered")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _grouped(rows: DataFrame, like: Likeness) -> DataFrame:
    """row_id, doc_id, size, and first: the row of the smallest doc_id in the group, nulls last; null if it's alone."""
    found = settled(linked_rows(rows, like).join(rows.select("row_id", "doc_id"), "row_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    groups = settled(found.groupBy("root").agg(first, F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"))
    return found.join(broadcast_if_small(groups), "root", "left").select("row_id", "doc_id", "size", "first")


def near_copies(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """doc_id, size of its n-gram set, and component_id: the smallest doc_id that links lead to."""
    return _grouped(numbered(docs.select("doc_id", "text")), like).select(
        "doc_id", "size", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def near_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences, directly or through others."""
    return near_copies(read_documents(spark, sf_dir), Likeness(3, 90, 100)).withColumnRenamed("size", "n_shingles")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id, or repeat an earlier row."""
    rows = numbered(docs)
    extra = settled(_grouped(rows, Likeness()).where("first.row_id <> row_id").select("row_id"))
    return rows.join(broadcast_if_small(extra), "row_id", "left_anti").select(*docs.columns)
