"""Toxic documents, found by a linear classifier of character n-grams.

A feature is a run of 3 to 5 characters within a word, its edges included. Its
value is 1 where a text has it, times the log-count ratio of naive Bayes: how
much more often toxic texts have it than others. Only features whose ratio is
surely not chance are kept, so that a long clean text doesn't gather score by
its length. A logistic regression on them is trained on a bounded sample of
labelled documents; every text is then scored whole.

Cases: a null or empty text has no feature and gets the lowest score that the
model gives to a text without any; without labels of both kinds every score is
0; equal texts have equal scores; upper and lower case are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, read_documents
from tillcast.llm.labels import labelled_texts, report, text_score
from tillcast.llm.words import text_slices, words_of

MOST_LABELLED = 20_000
ENTRIES = 1 << 20
BITS = 20
SIZES = (3, 4, 5)
SURE = 2.5
# Each byte of text has several n-grams of eight bytes, so slices are small.
SLICE = 1 << 20
THRESHOLD = 0.7


class Model(NamedTuple):
    """Features in ascending order, their weights, and the score's constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def word_grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each word, and the word's number. A word is framed by an edge mark, U+0000, on either side."""
    plain = pc.replace_substring(distinct, "\0", "\ufffd")
    text = "\0" + "\0".join(plain.to_pylist()).lower() + "\0"
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edges = np.cumsum(chars == 0)
    word = edges - 1
    grams, words = [], []
    for n in SIZES:
        last = len(chars) - n + 1
        if last <= 0:
            continue
        inner = edges[n - 2:n - 2 + last] == edges[:last]
        code = np.zeros(last, np.uint64)
        for i in range(n):
            code = (code + chars[i:i + last] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        at = np.flatnonzero(inner)
        grams.append((code[at] >> np.uint64(64 - BITS)).astype(np.int64))
        words.append(word[at])
    return (np.concatenate(grams), np.concatenate(words)) if grams else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def text_grams(texts: pa.Array, features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each n-gram that a text has, once each; with ``features``, their places among these only."""
    words = words_of(texts)
    gram, word = word_grams(words.distinct)
    if features is not None:
        place = np.searchsorted(features, gram)
        known = np.flatnonzero(np.append(features, -1)[place] == gram)
        gram, word = place[known], word[known]
    order = np.argsort(word, kind="stable")
    gram, word = gram[order], word[order]
    starts = np.searchsorted(word, np.arange(len(words.distinct) + 1))
    has = np.flatnonzero(np.diff(starts)[words.code]) if len(words.code) else np.zeros(0, np.int64)
    pair = np.unique(words.row[has].astype(np.int64) * len(words.distinct) + words.code[has])
    row, code = np.divmod(pair, max(1, len(words.distinct)))
    lengths = np.diff(starts)[code]
    shift = np.repeat(starts[code] - np.cumsum(lengths) + lengths, lengths)
    found = gram[np.arange(int(lengths.sum())) + shift]
    both = np.unique((np.repeat(row, lengths) << BITS) + found)
    return both >> BITS, both & ((1 << BITS) - 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch, texts in text_slices(batches, "text", SLICE):
        row, gram = text_grams(texts)
        toxic = batch.column("label").to_numpy()[row] == 1
        seen[1] += np.bincount(gram[toxic], minlength=1 << BITS)
        seen[0] += np.bincount(gram[~toxic], minlength=1 << BITS)
    some = np.flatnonzero(seen.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[1][some]), pa.array(seen[0][some])],
                                     names=["gram", "toxic", "clean"])


def _fit(ends: np.ndarray, has: np.ndarray, ratio: np.ndarray, y: np.ndarray, penalty: float = 1e-3,
         steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty, by accelerated gradient descent.

    Row ``k`` has the features ``has[ends[k]:ends[k + 1]]``, each with its ratio as value.
    """
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + ENTRIES, ENTRIES)).clip(0, len(y)))
    parts = [(slice(a, b), has[ends[a]:ends[b]], np.repeat(np.arange(b - a, dtype=np.int32), np.diff(ends[a:b + 1])))
             for a, b in zip(cuts[:-1], cuts[1:])]
    squares = sum(float(np.square(ratio)[column].sum()) for _, column, _ in parts)
    scale = 4.0 / (squares / len(y) * 2 + 1)
    w = last = np.zeros(len(ratio) + 1)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        values, slope = ahead[:-1] * ratio, np.zeros(len(w))
        for rows, column, row in parts:
            total = np.bincount(row, values[column], rows.stop - rows.start) + ahead[-1]
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y[rows]
            slope[:-1] += np.bincount(column, error[row], len(ratio))
            slope[-1] += error.sum()
        slope[:-1] *= ratio
        slope /= len(y)
        slope[:-1] += penalty * ahead[:-1]
        last, w = w, ahead - scale * slope
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """A model from at most ``most`` labelled documents; what reaches the driver are the features that each has."""
    texts = labelled_texts(docs, labels, "toxic", most)
    n = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    none = Model(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    if not n.get(1) or not n.get(0):
        return none
    toxic, clean = F.sum("toxic") + 1, F.sum("clean") + 1
    ratio = F.log(toxic / (n[1] + 2)) - F.log(clean / (n[0] + 2))
    ratios = (map_arrow(texts, _counts, "gram long, toxic long, clean long").groupBy("gram")
              .agg(ratio.alias("ratio"), (ratio / F.sqrt(1 / toxic + 1 / clean)).alias("sure"))
              .where(F.abs("sure") >= SURE).select("gram", "ratio").toArrow().sort_by("gram"))
    if not len(ratios):
        return none
    features, ratio = ratios.column("gram").to_numpy(), ratios.column("ratio").to_numpy()

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches, "text", SLICE):
            row, place = text_grams(part, features)
            lists = np.split(place.astype(np.int32), np.searchsorted(row, np.arange(1, len(part))))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(lists, pa.list_(pa.int32()))],
                                             names=["label", "has"])

    rows = map_arrow(texts, present, "label int, has array<int>").toArrow()
    has = rows.column("has").combine_chunks()
    weights, constant = _fit(has.offsets.to_numpy(), has.flatten().to_numpy(), ratio,
                             rows.column("label").to_numpy().astype(float))
    return Model(features, weights * ratio, constant)


def toxicity(docs: DataFrame, model: Model) -> Column:
    """Score from 0 to 1 of the text column."""
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in text_slices([pa.record_batch([texts], ["text"])], "text", SLICE):
            row, place = text_grams(part, model.features)
            total = np.bincount(row, model.weights[place], len(part)) + model.constant
            with np.errstate(over="ignore"):
                out.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return text_score(docs, score)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of two thirds of the labelled ones."""
    docs = read_documents(spark, sf_dir)
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return report(docs, toxicity(docs, model), THRESHOLD)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model trained on them doesn't call toxic."""
    model = train(docs, labels)
    return docs.where(toxicity(docs, model) < THRESHOLD)
