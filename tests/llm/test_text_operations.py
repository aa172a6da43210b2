"""Small made-up texts, odd rows included, against brute-force versions."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.llm import duplicates, fingerprints, licenses, mixing

TEXTS = [None, "", "   ", "one", "Two words", "É ñ. Ça va? Oui.\n", "x " * 3000, "same text here now ok", "same text here now ok"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "kept") for i, t in enumerate(TEXTS)]
    rows += [(100 + i, f"word{i} and more words in number {i} " * (1 + i % 5), f"s{i % 3}", None) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


@pytest.fixture
def folder(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def no_rows(docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    return f"{tmp_path}/none"


def test_mix_meets_targets_and_is_repeatable(spark, folder):
    got = mixing.mix_documents(spark, folder).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.size for r in got if r.doc_id < 100} == sizes
    by_source = {}
    for r in got:
        assert r.taken <= 3 * r.size
        by_source.setdefault((r.source_size, r.target), []).append(r)
    total = sum(r.size for r in got)
    assert sum(t for _, t in by_source) == pytest.approx(total)
    for (_, target), rows in by_source.items():
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows) / 2 + 1
    assert sorted(mixing.mix_documents(spark, folder).collect()) == sorted(got)


def test_capped_sources_pass_on_their_excess(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), (None, 190, 1)], "source string, source_size long, rows long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    target = {r.source: r.target for r in mixing.source_targets(sizes, weights).collect()}
    assert target == pytest.approx({"a": 30, "b": 180, None: 90})


def test_preference_changes_chances_within_a_source(spark):
    docs = spark.range(4000).select("id", F.lit("s").alias("source"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    taken = mixing.copies_taken(docs, weights, F.lit(1).cast("long"), F.col("source"), F.col("id"), total=1000,
                                preference=F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0))
    n = {r.even: r.n for r in taken.groupBy((F.col("doc.id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert n[True] + n[False] == pytest.approx(1000, abs=1) and 2.4 < n[True] / n[False] < 3.7


def test_mixed_corpus_keeps_columns(docs):
    mixed = mixing.mixed_corpus(docs)
    assert mixed.schema == docs.schema
    assert mixed.where("size = 'kept'").count() > 0


def test_license_places(spark, tmp_path):
    texts = ["MIT License. The mit-license", "Apache\nLicense, general public license v3 and General Public License", None,
             "mit licenses, license mit", "Permission is hereby granted, free of charge, to any person obtaining a copy",
             "mit license " * 500, "MİT license", "KMIT license", "GENERAL PUBLIC"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in licenses.license_report(spark, str(tmp_path)).collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for i in range(len(words)) for phrase, label in
                  (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert r.doc_id != 4 or r.labels == "mit"


def _license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = list(enumerate((*licenses.PHRASES, *licenses.NOTICES)))
    found = licenses.find_licenses(docs, F.col("text"), ["doc_id"]).select("doc_id", licenses._labels(index).alias("labels"))
    return [r.labels for r in found.orderBy("doc_id").collect()]


def test_license_notices_in_their_own_words(spark):
    notices = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided": "bsd",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "under the terms of the GNU Lesser General Public License as published by": "gpl,lgpl",
        "under the terms of the GNU Affero General Public License as published by": "agpl,gpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc",
        "Text and pictures are licensed under CC BY 4.0.": "cc",
    }
    assert _license_labels(spark, list(notices)) == list(notices.values())


def test_license_notice_whose_missing_word_stands_elsewhere(spark):
    notice = "Permission is hereby granted, free of charge, to any person {} a copy of this software."
    plain = [notice.format("obtaining")] * 3
    texts = [notice.format("getting") + " Much more text. " * 9 + "After obtaining it, he left.",
             notice.format("getting").replace("Permission", "Leave") + " Obtaining permission.",
             notice.format("obtaining").replace("hereby", "now")]
    assert _license_labels(spark, [*texts, *["permission hereby granted charge"] * 9, *plain])[:3] == ["mit", "", ""]


def test_fingerprints_follow_edits(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for this, following in zip(rows, rows[1:] + rows[:1]):
        text, half = this.text or "", len(this.text or "") // 2
        edited = text[:len(text) - half] + (following.text or "")[:half]
        r = got[this.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_next == 1 or r.fingerprint != got[following.doc_id].fingerprint
    assert got[7].fingerprint == got[8].fingerprint and got[0].fingerprint == got[1].fingerprint


def test_fingerprints_add_up(spark):
    make = lambda text: fingerprints.fingerprint(fingerprints.paragraph_hashes(F.lit(text)))
    a, b, both = make("One.\n"), make("Two.\nThree.\n"), make("Three.\nOne.\nTwo.\n")
    row = spark.range(1).select((fingerprints.added(a, b) == both).alias("x"), (fingerprints.removed(both, b) == a).alias("y"))
    assert row.first() == (True, True)


def test_next_document_across_sparse_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 4)
    ids = sorted({-9, 0, 1, 2, 3, 4, 17, 18, 400, 401, 999, *range(2000, 2100, 7)})
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string").repartition(3)
    got = {r.id: r.next.id for r in fingerprints.with_next(docs, "id", "text", ["id"]).collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1]))


def _groups(texts, n, part, whole):
    sets, root = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root[i] = i
    for _ in range(len(texts)):
        for i in texts:
            for j in texts:
                if sets[i] and whole * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize(("like", "rows"), [((3, 90, 100), 4096), ((5, 8, 10), 4096), ((5, 8, 10), 5)])
def test_near_copies_are_those_of_all_pairs(spark, monkeypatch, like, rows):
    monkeypatch.setattr(duplicates, "ROWS", rows)
    texts = dict(enumerate([None, "", " \n", "a", "A", "a b", "b a", "a b c", "a b c d", "a b c d"]))
    base = [f"w{k}" for k in range(120)]
    for k in range(24):
        words = base[:]
        for place in range(k):
            words[(place * 5 + k) % 120] = f"edit{k // 2}"
        texts[50 + k] = " ".join(words)
    texts |= {90 + k: " ".join(base[:40] + [f"own{k}-{i}" for i in range(60)]) for k in range(6)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r["size"], r.component_id) for r in duplicates.near_copies(docs, duplicates.Likeness(*like)).collect()}
    assert got == _groups(texts, *like)
    assert max(Counter(root for _, root in got.values()).values()) > 2


def test_one_document_of_each_group_stays(docs):
    kept = duplicates.one_of_each(docs)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 7 in ids and 8 not in ids and {0, 1, 2} <= ids


def test_null_and_repeated_ids_are_rows_of_their_own(spark):
    text = " ".join(f"w{k}" for k in range(40))
    other = " ".join(f"v{k}" for k in range(40))
    rows = [(None, text), (3, text), (3, text), (2, other), (2, other), (2, "a text that has no copy"), (None, "alone"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter(tuple(r) for r in duplicates.near_copies(docs).select("doc_id", "component_id").collect())
    assert got == {(None, 3): 1, (3, 3): 2, (2, 2): 3, (None, None): 2}
    kept = Counter(tuple(r) for r in duplicates.one_of_each(docs).collect())
    assert kept == Counter([(3, text), (2, other), (2, "a text that has no copy"), (None, "alone"), (None, "")])


@pytest.mark.parametrize("report", [mixing.mix_documents, licenses.license_report, fingerprints.fingerprint_report,
                                    duplicates.near_copy_report])
def test_empty_tables(spark, no_rows, report):
    assert report(spark, no_rows).count() == 0
