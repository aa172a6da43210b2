"""Differences between sources against a plain computation, on small made-up texts with ties and odd rows."""

import re
from collections import Counter, defaultdict

import pytest

from tillcast.llm import divergence
from tillcast.llm.divergence import Terms

ROWS = [("A b, c-d! É é", "en", "s1"), ("b b b x1y", "en", "s1"), ("c c d", "en", "s2"), (None, "en", "s3"), ("", None, None),
        ("É é É", None, "s1"), ("ß 漢字 ß", "", "s2"), ("a b c d", "en", None), ("one", "xx", "only")]
ROWS += [(f"tie{'abcdefgh'[i % 8]} common tie{'hgfedcba'[i % 8]} word\tB", "en", f"s{i % 3}") for i in range(60)]


def _expected(how):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ROWS:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    rows = []
    for lang, mine in sources.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= how.least_docs)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + how.added) // (total + how.added * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in mine}
        q = shares(sum((counts[lang, s] for s in mine), Counter()))
        for s in mine:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in mine if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:how.named]
            rows += [(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(pairs)]
            rows += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(terms)]
    return sorted(rows)


@pytest.mark.parametrize("how", [Terms(1, 5, 50), Terms(2, 1, 3), Terms(1000, 5, 50)])
def test_differences_and_terms(spark, monkeypatch, how):
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 16)
    docs = spark.createDataFrame([(1, *r, 9) for r in ROWS], "doc_id long, text string, lang string, source string, term int")
    want = _expected(how)
    assert sorted(map(tuple, divergence.source_divergence(docs.repartition(3), how).collect())) == want
    assert any(r[2] == "term" for r in want) == (how.least_docs < 1000)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
