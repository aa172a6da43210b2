"""Fingerprints and their links against plain versions, on small made-up texts and numbers."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import simhash

TEXTS = [None, "", " \t\n", "One", "one two", "one two three", "É ñ É ñ É ñ É ñ", "a\x00b c d e f g", "x y " * 4000]


def _plain_fingerprint(spark, texts, words):
    """By Spark's own hash of the same sequences."""
    grams = []
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        grams += [(i, " ".join(found[k:k + words])) for k in range(max(1, len(found) - words + 1))] if found else []
    hashes = spark.createDataFrame(grams, "i int, gram string").select("i", F.xxhash64("gram").alias("h")).collect()
    out = [0] * len(texts)
    for i in range(len(texts)):
        mine = [r.h % 2 ** 64 for r in hashes if r.i == i]
        out[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in mine) > len(mine))
    return out


def test_fingerprints_take_the_majority_of_each_bit(spark):
    assert [simhash.fingerprint(t, 3) for t in TEXTS] == _plain_fingerprint(spark, TEXTS, 3)


def _plain_links(prints, radius):
    root = {p: p for p in prints}
    for p in sorted(root):
        for q in root:
            if root[p] != root[q] and bin(p ^ q).count("1") <= radius:
                keep, drop = sorted((root[p], root[q]))
                root = {k: keep if v == drop else v for k, v in root.items()}
    return root


def _clustered(random, clusters, size):
    centres = random.integers(0, 1 << 64, clusters, np.uint64)
    prints = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(size):
            for bit in random.integers(0, 64, random.integers(1, 5)).tolist():
                c ^= 1 << bit
            prints.add(c)
    return sorted(prints)


@pytest.mark.parametrize("clusters, size", [(150, 2), (3, 120)])
def test_no_link_is_lost_in_small_cells_or_blocks(spark, monkeypatch, clusters, size):
    monkeypatch.setattr(simhash, "BLOCK", 40)
    monkeypatch.setattr(simhash.pivot_tree, "__defaults__", (20,))
    prints = _clustered(np.random.default_rng(clusters), clusters, size)
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    found = simhash.linked_prints(spark.createDataFrame(rows, "print long"), 3).collect()
    groups = {p: p for (p,) in rows} | {r.node: r.root for r in found}
    want = _plain_links(prints, 3)
    signed = {p: r[0] for p, r in zip(prints, rows)}
    assert {frozenset(k for k in groups if groups[k] == g) for g in groups.values()} == {
        frozenset(signed[k] for k in want if want[k] == g) for g in want.values()}
    assert len(set(want.values())) < len(prints)


def test_odd_rows(spark, monkeypatch):
    """Null and repeated ids, texts without words, copies that are many, and a clashing column."""
    monkeypatch.setattr(simhash, "MANY_COPIES", 3)
    copy = "the same text in every one of these rows"
    rows = [(5, None), (3, ""), (None, "  "), (None, "alone without an id"), (8, copy), (8, copy), (7, copy), (9, copy), (None, copy),
            (20, "nothing else here is like this line of words")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    got = sorted(map(tuple, simhash.near_prints(docs, 3).select("doc_id", "component_id").collect()), key=repr)
    assert got == sorted([(5, 3), (3, 3), (None, 3), (None, None), (8, 7), (8, 7), (7, 7), (9, 7), (None, 7), (20, 20)], key=repr)
    assert simhash.near_prints(docs.limit(0), 3).count() == 0
