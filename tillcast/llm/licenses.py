"""Find software licences in whole texts through a positional index of rare words.

The index holds, for each licence notice, its rare words and their places. A
scan keeps only the words of a text that are in the index, with their
positions. How many texts hold each word then gives its rarity over the whole
corpus. For each notice, its rarest words are looked up, one more than it may
lack: every place of such a word says where the notice would start, and the
other words must stand at their places relative to that start. Short phrases
must match in full; a longer notice may lack a fifth of its rare words, but not
its key phrase.

Everything is done row by row with SQL functions, so one licence that stands in
a third of all texts needs no more memory or time than any other.

Cases: a null or empty text has 0 words and no label; a phrase is found however
often it is repeated; equal rows give equal results; an empty table gives none.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import read_documents, settled

WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
ENOUGH = 0.8


class Notice(NamedTuple):
    """A label, the notice's rare words with their places, counted in words from its start, and those it can't lack."""

    label: str
    words: tuple[tuple[str, int], ...]
    key: tuple[str, ...]

    @property
    def spare(self) -> int:
        """How many of its rare words a notice may lack."""
        return min(len(self.words) - len(self.key), int(len(self.words) * (1 - ENOUGH) + 1e-9))


def _phrase(label: str, text: str) -> Notice:
    return Notice(label, tuple((w, i) for i, w in enumerate(text.split())), tuple(text.split()))


def _notice(label: str, sentence: str, rare: str, key: str) -> Notice:
    words = sentence.split()
    return Notice(label, tuple((w, words.index(w)) for w in rare.split()), tuple(key.split()))


PHRASES = (
    _phrase("mit", "mit license"),
    _phrase("apache", "apache license"),
    _phrase("gpl", "general public license"),
)

# The opening sentence of well-known licence notices, its rare words, and the key phrase among them.
NOTICES = (
    _notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "permission hereby granted charge obtaining", "hereby granted"),
    _notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution source binary forms modification permitted", "binary forms"),
    *(_notice("isc", f"permission to use copy modify {joined} distribute this software for any purpose with or without fee "
              "is hereby granted", "permission modify distribute purpose fee hereby granted", "hereby granted") for joined in ("and", "and or")),
    _phrase("mpl", "mozilla public license"),
    _phrase("lgpl", "lesser general public license"),
    _phrase("agpl", "affero general public license"),
    _phrase("cc", "creative commons"),
    _phrase("cc", "licensed under cc by"),
)


def _ascii_lower(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def indexed_words(docs: DataFrame, text: Column, words: list[str], keep: list[str]) -> DataFrame:
    """``keep``, the number of words, and hits: the words that are in the index, with their positions."""
    found = F.array_compact(F.transform(F.col("words_"), lambda w, i: F.when(w.isin(words), F.struct(
        i.cast("long").alias("at"), w.alias("word")))))
    split = F.regexp_extract_all(_ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return (docs.select(*keep, split.alias("words_"))
            .select(*keep, F.size("words_").cast("long").alias("n_words"), found.alias("hits")))


def _has(word: str, hits: Column | str = "hits") -> Column:
    return F.exists(hits, lambda h: h["word"] == word)


def word_rarity(hits: DataFrame, words: list[str]) -> dict[str, float]:
    """log(texts / texts with the word), counted over all texts; one number per word of the index."""
    has = [F.sum(_has(w).cast("long")).alias(w) for w in words]
    row = hits.agg(F.count(F.lit(1)).alias("n_"), *has).first()
    return {w: math.log((row["n_"] + 1) / ((row[w] or 0) + 1)) for w in words}


def _places(notice: Notice, rarity: dict[str, float]) -> Column:
    """Where the notice stands in the text: its start, and the share of its rare words found there."""
    width = max(i for _, i in notice.words) + 1
    sought = sorted(notice.words, key=lambda p: (-rarity[p[0]], p))[:notice.spare + 1]

    def at(hit: Column, k: Column) -> Column:
        near = F.slice("hits", F.greatest(k + 2 - width, F.lit(1)), F.lit(2 * width - 1))

        def starting(start: Column, rarer: list[str]) -> Column:
            fits = F.filter(near, lambda x: reduce(or_, [(x["word"] == w) & (x["at"] == start + i)
                                                         for w, i in notice.words]))

            def place(found: Column) -> Column:
                # A start that a rarer word gives too is counted there.
                lacks = [~_has(w, found) for w in notice.key] if notice.spare else []
                again = [_has(w, found) for w in rarer]
                here = F.struct(start.alias("at"), (F.size(found) / len(notice.words)).alias("share"))
                return F.when(~reduce(or_, [*lacks, *again], F.lit(False)), here)

            return F.transform(F.array(fits), place)[0]

        return F.coalesce(*[F.when(hit["word"] == w, starting(hit["at"] - i, [v for v, _ in sought[:n]]))
                            for n, (w, i) in enumerate(sought)])

    least = (len(notice.words) - notice.spare) / len(notice.words)
    return F.filter(F.array_compact(F.transform("hits", at)), lambda p: p["share"] >= least - 1e-9)


def find_licenses(docs: DataFrame, text: Column, keep: list[str], phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``keep``, n_words, places (one array of starts per phrase and notice) and their shares, for every text."""
    index = (*phrases, *notices)
    words = sorted({w for n in index for w, _ in n.words})
    found = settled(indexed_words(docs, text, words, keep))
    rarity = word_rarity(found, words)
    return found.select(*keep, "n_words", *[_places(n, rarity).alias(f"places_{k}") for k, n in enumerate(index)])


def _labels(index: list[tuple[int, Notice]]) -> Column:
    found = [F.when(F.size(f"places_{k}") > 0, F.lit(n.label)) for k, n in index]
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document: exact places of the main phrases, and labels of all notices found."""
    found = find_licenses(read_documents(spark, sf_dir), F.col("text"), ["doc_id"])
    index = list(enumerate((*PHRASES, *NOTICES)))
    base = index[:len(PHRASES)]
    starts = F.transform(F.concat(*[F.col(f"places_{k}") for k, _ in base]), lambda p: p["at"])
    shares = F.transform(F.concat(*[F.col(f"places_{k}") for k, _ in index]), lambda p: p["share"])
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(base).alias("base_labels"), _labels(index).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))
