"""Document quality from trusted good documents and unlabelled web text.

Positive-unlabelled learning: no bad example is needed. Unlabelled text is a
mixture of good and bad. The share of good documents (the class prior) is
estimated from the labelled sample, as the lower end of its 95 % interval, since
too large a share would hide bad text. The risk of calling bad text good is the
risk on unlabelled text less the part that its good documents cause, and this
difference is never let fall below zero, which would be overfitting.

A text is described by simple measures of its characters and words (kinds of
characters, lengths, repetition), each cut into ranges by quantiles; the model is
a sum of one weight for each measure's range. Every text is scored whole.

Cases: a null or empty text has all measures 0 and is scored like any other;
without any positive label every score is 0; equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, read_documents, settled
from tillcast.llm.labels import labelled_texts, report, sample, text_score
from tillcast.llm.words import starts_of, text_slices, words_of
from tillcast.operators.sizing import broadcast_if_small

MOST_POSITIVE = 10_000
MOST_UNLABELLED = 20_000
RANGES = 16
THRESHOLD = 0.5

# Kinds of bytes: capitals, digits, sentence marks, other ASCII marks, white space, bytes of other letters.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "!#$%&*+/<=>@[\\]^_`{|}~", " \t\n\r")


class Model(NamedTuple):
    """Upper edges of each measure's ranges, a weight for each range, and the score's constant."""

    edges: np.ndarray
    weights: np.ndarray
    constant: float


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()) + b"\0", np.uint8)
    ends = np.cumsum(size)
    out = [np.log1p(size)]
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind.encode())] = True
        before = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        out.append(_share(before[ends] - before[ends - size], size))
    words = words_of(texts)
    starts = starts_of(words.row, len(texts))
    count = np.diff(starts)
    pair = np.unique(words.row.astype(np.int64) * max(1, len(words.distinct)) + words.code)
    different = np.bincount(pair // max(1, len(words.distinct)), minlength=len(texts))
    again = np.zeros(len(words.row) + 1, np.int64)
    again[1:-1] = np.cumsum((words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])) if len(
        words.row) > 1 else 0
    again[-1] = again[-2] if len(again) > 1 else 0
    one = pc.binary_length(words.distinct).to_numpy(zero_copy_only=False) == 1
    single = np.bincount(words.row, one[words.code], len(texts)) if len(words.row) else np.zeros(len(texts))
    out += [_share(size, count), _share(different, np.sqrt(count)), _share(different, count),
            _share(again[starts[1:]] - again[starts[:-1]], count), _share(single, count)]
    return np.stack(out, axis=1)


def _ranges(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of each measure's range, counted over all measures."""
    place = [np.searchsorted(edges[k], x[:, k], "left") + k * RANGES for k in range(x.shape[1])]
    return np.stack(place, axis=1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05,
        penalty: float = 1e-4) -> Model:
    """Minimise the non-negative risk, by Adam on all rows at once."""
    quantiles = np.linspace(0, 1, RANGES + 1)[1:-1]
    edges = np.quantile(unlabelled, quantiles, axis=0).T
    good, any_ = _ranges(positive, edges), _ranges(unlabelled, edges)
    width = edges.shape[0] * RANGES
    w = np.zeros(width + 1)
    mean, spread = np.zeros_like(w), np.zeros_like(w)

    def slope(rows: np.ndarray, each: np.ndarray) -> np.ndarray:
        total = np.bincount(rows.ravel(), np.repeat(each, rows.shape[1]), width)
        return np.append(total, each.sum()) / len(rows)

    for step in range(1, steps + 1):
        f, g = w[good].sum(axis=1) + w[-1], w[any_].sum(axis=1) + w[-1]
        bad_risk = np.logaddexp(0, g).mean() - prior * np.logaddexp(0, f).mean()
        bad_slope = slope(any_, _sigmoid(g)) - prior * slope(good, _sigmoid(f))
        total = prior * slope(good, -_sigmoid(-f)) + bad_slope if bad_risk >= 0 else -bad_slope
        total[:-1] += penalty * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * total, 0.999 * spread + 0.001 * total ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Model(edges, w[:-1], float(w[-1]))


def _measured(texts: DataFrame) -> np.ndarray:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(measures(part).tolist(), pa.list_(pa.float64()))], names=["x"])

    rows = map_arrow(texts.select("text"), measure, "x array<double>").toArrow().column("x").combine_chunks()
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from bounded samples: ``MOST_POSITIVE`` good documents and ``MOST_UNLABELLED`` of any kind."""
    known = labelled_texts(docs, labels, "quality", MOST_POSITIVE)
    n = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not n.get(1):
        return Model(np.zeros((0, RANGES - 1)), np.zeros(0), -np.inf)
    count = sum(n.values())
    share = n[1] / count
    prior = share - 2 * (share * (1 - share) / count) ** 0.5
    some = settled(sample(docs.select("doc_id").where("doc_id IS NOT NULL").distinct(), MOST_UNLABELLED))
    unlabelled = docs.select("doc_id", "text").join(broadcast_if_small(some), "doc_id")
    return fit(_measured(known.where("label = 1")), _measured(unlabelled), prior)


def quality(docs: DataFrame, model: Model) -> Column:
    """Score from 0 to 1 of the text column."""
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in text_slices([pa.record_batch([texts], ["text"])], "text"):
            x = measures(part)
            total = model.weights[_ranges(x, model.edges)].sum(axis=1) if len(model.edges) else np.zeros(len(part))
            out.append(_sigmoid(total + model.constant) if len(model.edges) else total)
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return text_score(docs, score)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled good ones."""
    docs = read_documents(spark, sf_dir)
    return report(docs, quality(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))), THRESHOLD)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model trained on them calls good."""
    return docs.where(quality(docs, train(docs, labels)) >= THRESHOLD)
