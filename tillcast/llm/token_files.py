"""Write a corpus as compressed token ids, and read it back.

A token folder holds segments of one to two times ``SEGMENT_IDS`` ids (less where
a task has less), in ascending order of documents. A segment is a row with its
place (part, segment), the ids and token counts of its documents, and the coded
ids (see ``rangecoder``). Documents never cross segments, so any task can read any
segment alone, and a reader needs no more memory than one segment or its largest
document takes.

Cases: a null or empty text is its end id alone; rows with equal document ids
stand one after the other, and those without one come first; an empty table gives
an empty folder; damaged data raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm import rangecoder
from tillcast.llm.common import map_arrow, read_documents
from tillcast.llm.packing import tokenizer_file
from tillcast.llm.words import text_slices, word_tokens
from tillcast.operators.sizing import broadcast_if_small
from tillcast.session import new_run_dir

SEGMENT_IDS = 3 << 20
END_ID = 1


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise whole texts, end each with ``end_id``, and write them to a new folder in ascending doc_id order."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment(size: int) -> pa.RecordBatch:
            doc_ids = pa.chunked_array([w[0] for w in waiting[:size]]).combine_chunks()
            counts = np.concatenate([w[1] for w in waiting[:size]])
            ids = np.concatenate([w[2] for w in waiting[:size]])
            del waiting[:size]
            coded = rangecoder.encode(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([int(counts.sum())]),
                 pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([coded], pa.binary())],
                names=["part", "segment", "n_ids", "doc_ids", "counts", "coded"])

        for batch, texts in text_slices(batches, "text"):
            ids, starts = word_tokens(tokenizer).ids(texts)
            waiting.append((batch.column("doc_id"), np.diff(starts) + 1, np.insert(ids, starts[1:], end_id)))
            held = np.cumsum([len(w[2]) for w in waiting])
            if held[-1] >= 2 * SEGMENT_IDS:
                yield segment(int(np.searchsorted(held, SEGMENT_IDS)) + 1)
                number += 1
        if waiting:
            yield segment(len(waiting))

    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(number, "doc_id").sortWithinPartitions("doc_id"))
    schema = "part int, segment int, n_ids long, doc_ids array<long>, counts array<long>, coded binary"
    map_arrow(ordered, segments, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids before it in the folder), n_tokens and ids (little-endian, 32 bits) of each document."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, segment, doc_ids, counts, coded = (batch.column(k)[row].as_py() for k in range(5))
                data = rangecoder.decode(coded).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                starts = ends - counts
                offsets = np.append(starts, len(data) // 4) * 4
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * size, pa.int32()), pa.array([segment] * size, pa.int32()),
                     pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(counts, pa.int64()),
                     pa.array([crc32(ids[k].as_buffer()) for k in range(size)], pa.int64()), ids.cast(pa.binary())],
                    names=["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    stored = spark.read.parquet(path)
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", before(Window.partitionBy(F.lit(0)).orderBy("part")).alias("part_start"))
    places = stored.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("start"))
    places = places.join(parts, "part").select("part", "segment", (F.col("start") + F.col("part_start")).alias("start"))
    rows = map_arrow(stored.select("part", "segment", "doc_ids", "counts", "coded"), documents,
                     "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(broadcast_if_small(places), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, size and checksum of each document in a token folder, as read back from it."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_documents(spark, sf_dir), path, tokenizer_file())
    return read_tokens(spark, path).drop("ids")
