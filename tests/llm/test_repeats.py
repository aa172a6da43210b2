"""Runs of repeated words against trying every period, on small made-up texts."""

import numpy as np
import pytest

from tillcast.llm import repeats


def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def _collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    random = np.random.default_rng(3)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "b a b a b a b a", "b a b a b a b", "A a A a A a A a a a a a a a",
             "x a b c a b c a b c a b c a b c a b c a y z y z y z y z", "é é é é " * 5, "w " * 3000, "p q " * 2000 + "r"]
    for letters in (1, 2, 3):
        texts += [" ".join(random.choice(list("abc")[:letters], size)) for size in (7, 40, 200) for _ in range(8)]
    for _ in range(10):
        part = random.choice(list("abcdefgh"), 9).tolist()
        texts.append(" ".join(part[:3] + part * 5 + part[:4] + ["end"] + part[:2] * 6))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = repeats.with_runs(docs.coalesce(1)).collect()
    assert len(got) == len(texts)
    with_runs = 0
    for r, text in zip(got, texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(x) for x in r.runs]
        assert runs == _plain_runs(words), text
        assert r.collapsed == _collapsed(words, runs)
        with_runs += bool(runs)
    assert with_runs > 30
    assert repeats.run_report(docs.limit(0)).count() == 0


def test_large_intervals_are_worked_off_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 5)
    words = "a b a b a b a b a b c a b a b a b a b".split()
    code = np.unique(words, return_inverse=True)[1]
    begin, end, period = repeats.find_runs(np.zeros(len(words), np.int64), code)
    assert list(zip(begin.tolist(), (end - begin).tolist(), period.tolist())) == _plain_runs(words)


def test_the_longest_run_comes_first_and_then_the_leftmost(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b c"), (2, "x")], "doc_id long, text string")
    first, none = repeats.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(none)[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("words", ["", "a", "a b c a b c"])
def test_texts_too_short_for_a_run(words):
    code = np.unique(words.split(), return_inverse=True)[1].astype(np.int64)
    assert not len(repeats.find_runs(np.zeros(len(code), np.int64), code)[0])
