"""Pack tokenised documents into as few fixed-length sequences as possible.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the fullest sequence that still has room, which a segment tree over the
remaining room finds in logarithmic time. A new sequence is opened only when
none has room.

Pieces of equal length are alike, so it's enough to know how many there are of
each length: Spark counts them, the tree places whole runs of equal pieces, and
every piece then looks up its own place by its length and its number among the
pieces of that length. What is placed in one go is bounded by the sequence
length, not by the number of documents, and the packing is the same as for one
piece at a time.

Cases: a null or empty text is one piece, its end id; only a document longer
than a sequence is cut; equal rows are packed separately; an empty table gives
no sequence.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import columns_ddl, map_arrow, read_documents, settled
from tillcast.llm.words import text_slices, word_tokens
from tillcast.operators.sizing import broadcast_if_small

CAPACITY = 2048
END_ID = 0


class Run(NamedTuple):
    """``count`` pieces of one length, ``per_sequence`` to each sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    per_sequence: int
    sequence: int
    offset: int


class RoomTree:
    """Which amounts of remaining room occur, as a segment tree: the least that suffices is found top down."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        k = room + self.leaves
        self.used[k] = used
        while k > 1:
            k //= 2
            self.used[k] = self.used[2 * k] or self.used[2 * k + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest room in use that is at least ``least``."""
        k = least + self.leaves
        while not self.used[k]:
            while k & 1:
                k //= 2
            if k == 0:
                return None
            k += 1
            if k & (k - 1) == 0:
                return None
        while k < self.leaves:
            k = 2 * k if self.used[2 * k] else 2 * k + 1
        return k - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    tree, sequences, runs = RoomTree(capacity), 0, []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            open_[room].append((sequence, count))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                available = -(-left // (capacity // length))
                sequences += available
            else:
                first, available = open_[room].pop()
                if not open_[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(available, left // each)
            rest = left - full * each if full < available else 0
            rest = min(rest, each - 1) if rest else 0
            runs.append(Run(length, done, full * each + rest, each, first, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            leave(room, first + full + bool(rest), available - full - bool(rest))
            done += full * each + rest
    return runs


def pieces(docs: DataFrame, text: str, keep: list[str], tokenizer: str, capacity: int = CAPACITY,
           end_id: int = END_ID) -> DataFrame:
    """Token counts and checksums of each document's pieces, numbered by length within their task."""
    rows = docs.select(*keep, F.col(text).alias("text_"))
    schema = columns_ddl(rows, keep)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32).tobytes()
        task = TaskContext.get().partitionId()
        for batch, texts in text_slices(batches, "text_"):
            ids, starts = word_tokens(tokenizer).ids(texts)
            total = np.diff(starts) + 1
            number = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            length = np.minimum(capacity, total[row] - piece * capacity)
            data = memoryview(ids).cast("B")
            begins = starts[row] + piece * capacity
            stops = np.minimum(begins + length, starts[row + 1])
            sums = [crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), stops.tolist())]
            for k in np.flatnonzero(piece == number[row] - 1).tolist():
                sums[k] = crc32(end, sums[k])
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            groups = np.flatnonzero(new)
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - groups[np.cumsum(new) - 1] + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            kept = [batch.column(c).take(pa.array(row)) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length),
                 pa.array(sums, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(rank)],
                names=[*keep, "piece", "start", "length", "ids_crc32", "task", "rank"])

    return map_arrow(rows, cut, f"{schema}, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack(docs: DataFrame, text: str, keep: list[str], tokenizer: str, capacity: int = CAPACITY,
         end_id: int = END_ID) -> DataFrame:
    """``keep`` for each piece with its place: sequence_id and offset."""
    cut = settled(pieces(docs, text, keep, tokenizer, capacity, end_id))
    counts = settled(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces")))
    per_length = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    runs = best_fit_decreasing({r["length"]: r["pieces"] for r in per_length}, capacity)
    table = np.array(runs or [Run(1, 0, 0, 1, 0, 0)], np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = cut.join(broadcast_if_small(before), ["length", "task"]).select(
        *keep, "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    schema = columns_ddl(numbered, numbered.columns[:-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts = table[:, 0], table[:, 1]
        keys = lengths * (1 << 48) + firsts
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            run = table[np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1]
            at = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 4] + at // run[:, 3]),
                 pa.array(run[:, 5] + at % run[:, 3] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return map_arrow(numbered, place, f"{schema}, sequence_id long, offset long")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(docs: DataFrame) -> DataFrame:
    return pack(docs, "text", ["doc_id"], tokenizer_file())


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into sequences of 2,048 tokens."""
    return packed_corpus(read_documents(spark, sf_dir))
