"""How each source's choice of words departs from the other sources of its language and from the language as a whole.

A term's share of a source is smoothed and scaled to a whole number, so results
are exact whatever the order of adding up. Only terms that enough documents of a
language use are kept.

The terms that a source uses most beyond its language are ranked by cells: terms
with the same count in the source and the same count in the language have the same
excess, so it is worked out once for each pair of counts. Cells are ranked by their
excess with the number of their terms, equal ones together, until enough terms are
covered. Only those are then named, in UTF-8 order where the excess is equal.

Cases: a null text, language or source counts as an empty one. A source without
terms has its rows too. Where no term is kept, sources don't differ (0). Every row
counts as a document, also if ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, read_documents, settled, ship_package
from tillcast.llm.words import text_slices, words_of
from tillcast.operators.sizing import broadcast_if_small

SCALE = 1_000_000_000
CELLS_AT_ONCE = 1 << 18
GROUP = ["lang", "source"]


class Terms(NamedTuple):
    """Which terms count, how many times each is taken to occur besides, and how many of a source's are named."""

    least_docs: int = 30
    added: int = 5
    named: int = 50


def _letters() -> np.ndarray:
    """For each byte its lower case if it is a letter or part of a character beyond ASCII, else a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    other = np.ones(128, bool)
    other[65:91] = other[97:123] = False
    table[:128][other] = 32
    return table


LETTERS = _letters()


def spaced_terms(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for everything that is no letter."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = LETTERS[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data else LETTERS[:0]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(letters))


def term_counts(docs: DataFrame, by: list[str]) -> DataFrame:
    """Partial counts: columns ``by``, term, its occurrences n there and the number of documents with it."""
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*by, "text")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            words = words_of(spaced_terms(texts))
            number = np.zeros(len(texts), np.int64)
            for c in by:
                coded = batch.column(c).dictionary_encode()
                number = number * len(coded.dictionary) + coded.indices.to_numpy()
            _, first, number = np.unique(number, return_index=True, return_inverse=True)
            many = len(words.distinct) + 1
            pairs, uses = np.unique(words.row * many + words.code, return_counts=True)
            row, code = np.divmod(pairs, many)
            cells, which = np.unique(number[row] * many + code, return_inverse=True)
            group, code = np.divmod(cells, many)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(first[group])) for c in by],
                 words.distinct.take(pa.array(code)).cast(pa.string()),
                 pa.array(np.bincount(which, uses, len(cells)).astype(np.int64)),
                 pa.array(np.bincount(which, minlength=len(cells)).astype(np.int64))],
                names=[*by, "term", "n", "docs"])

    return map_arrow(rows, count, f"{', '.join(f'{c} string' for c in by)}, term string, n long, docs long")


def _share(count: Column, total: Column, kept: Column, added: int) -> Column:
    """A term's smoothed share of all occurrences, as a whole number."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(20,0)") * (count + added).cast("decimal(18,0)"),
                           (total + added * kept).cast("decimal(20,0)")) + 1


def _named_terms(terms: DataFrame, sizes: DataFrame, how: Terms) -> DataFrame:
    """The terms of each source with the largest excess over its language, by cells of equal counts."""
    cells = terms.groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")).join(sizes, GROUP)
    excess = (_share(F.col("n"), F.col("total"), F.col("kept"), how.added)
              - _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"), how.added))
    cells = settled(cells.select(*GROUP, "n", "lang_n", "terms", excess.alias("value")).where("value > 0"))
    best = Window.partitionBy(*GROUP).orderBy(F.col("value").desc())
    values = (cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= how.named)
              .withColumn("before", F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("terms"))
              .where(F.col("before") < how.named).groupBy(*GROUP).agg(F.min("value").alias("least")))
    chosen = cells.join(broadcast_if_small(values), GROUP).where("value >= least").select(*GROUP, "n", "lang_n", "value")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "term"))
    return (terms.join(broadcast_if_small(chosen), [*GROUP, "n", "lang_n"])
            .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank"))
            .where(F.col("rank") <= how.named))


def _pairs(terms: DataFrame, sizes: DataFrame, how: Terms) -> DataFrame:
    """How much the shares of all kept terms differ between each two sources of a language.

    The result has a row for each two sources, so their list, one row each, is small
    enough to be sent to the tasks. Each task works on a bounded block of terms.
    """
    known = {}
    for r in sizes.select(*GROUP, "total", "kept").orderBy(*GROUP).collect():
        known.setdefault(r.lang, ([], [], r.kept))
        known[r.lang][0].append(r.source)
        known[r.lang][1].append(r.total + how.added * r.kept)
    per_block = {lang: max(1, CELLS_AT_ONCE // len(sources)) for lang, (sources, _, _) in known.items()}
    numbers = sizes.sparkSession.createDataFrame(
        [(lang, -(-kept // per_block[lang]) or 1) for lang, (_, _, kept) in known.items()], "lang string, blocks long")

    def compare(rows: pa.Table) -> pa.Table:
        lang = rows.column("lang")[0].as_py()
        sources, totals, _ = known[lang]
        place = {s: i for i, s in enumerate(sources)}
        which = np.array([place[s] for s in rows.column("source").to_pylist()])
        _, term = np.unique(rows.column("term").to_numpy(), return_inverse=True)
        totals = np.array(totals)
        share = np.repeat(SCALE * how.added // totals[:, None] + 1, term.max() + 1, axis=1)
        counts = [SCALE * (n + how.added) // int(t) + 1 for n, t in zip(rows.column("n").to_pylist(), totals[which])]
        share[which, term] = counts
        value = np.concatenate([np.abs(share - mine).sum(axis=1) for mine in share])
        one, other = np.divmod(np.arange(len(value)), len(sources))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.repeat(lang, len(value)), "source": names.take(pa.array(one)),
                         "item": names.take(pa.array(other)), "value": pa.array(value)})

    ship_package(sizes.sparkSession)
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    part = (terms.join(F.broadcast(numbers), "lang").select(*GROUP, "term", "n", block.alias("block"))
            .groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long"))
    summed = part.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    every = sizes.select(*GROUP).join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item"))
    return (every.join(summed, [*GROUP, "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
            .select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank")))


def source_divergence(docs: DataFrame, how: Terms = Terms()) -> DataFrame:
    """For each source of a language: the other sources by how much they differ, and its most excessive terms."""
    # Most terms are rare, so they are found first and never counted by source.
    lang_terms = settled(term_counts(docs, ["lang"]).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= how.least_docs).drop("docs"))
    terms = settled(term_counts(docs, GROUP).join(broadcast_if_small(lang_terms), ["lang", "term"])
                    .groupBy(*GROUP, "term", "lang_n").agg(F.sum("n").alias("n")))
    totals = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = lang_terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP]).distinct()
    sizes = settled(groups.join(totals, GROUP, "left").join(langs, "lang", "left").na.fill(0))
    return _pairs(terms, sizes, how).union(_named_terms(terms, sizes, how))


def divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sources of each language by how their words differ, and the terms that set each source apart."""
    return source_divergence(read_documents(spark, sf_dir))
