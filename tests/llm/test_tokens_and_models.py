"""Token files, packing, search, classifiers and page texts on small made-up rows."""

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm import extraction, packing, quality, rangecoder, token_files, topk, toxicity
from tillcast.llm.words import WordTokens, word_hashes

TEXTS = [None, "", "It's a TEST, isn't it? é É.\x1cx\x85y", "<|endoftext|> <|ENDOFTEXT|> a.b, c.. d., 12,5", "word " * 5000,
         "same", "same", "日本語。 ΑΣ", "İKİ, üç BİRİNCİ. Sonra é, b.\n,", ". , a.", "a,", "b" * 200 + ", " + "c" * 64 + ". " + "c" * 65]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(9 * i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def _ids(end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {9 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def _sum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=300), st.integers(1, 20))
def test_range_coder_round_trip(ids, times):
    data = np.array(ids * times, np.uint32)
    assert (rangecoder.decode(rangecoder.encode(data)) == data).all()


def test_damaged_ids_are_noticed():
    coded = bytearray(rangecoder.encode(np.arange(5000, dtype=np.uint32) % 700))
    coded[-600] ^= 255
    with pytest.raises(ValueError):
        rangecoder.decode(bytes(coded))


def test_token_folder_gives_back_all_ids(spark, folder):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_report(spark, folder).collect()}
    start, want = 0, {}
    for doc_id, ids in _ids(1).items():
        want[doc_id] = (start, len(ids), _sum(ids))
        start += len(ids)
    assert got == want


def _pack_one_by_one(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [(r, k) for k, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=120))
def test_runs_are_best_fit_decreasing(lengths):
    runs = packing.best_fit_decreasing({n: lengths.count(n) for n in set(lengths)}, 50)
    used, places = {}, 0
    for r in runs:
        for k in range(r.count):
            sequence, offset = r.sequence + k // r.per_sequence, r.offset + k % r.per_sequence * r.length
            assert used.get(sequence, 0) == offset
            used[sequence] = offset + r.length
            places += 1
    assert places == len(lengths)
    assert sorted(50 - u for u in used.values()) == _pack_one_by_one(lengths, 50)


def test_packing_places_every_token(spark, folder):
    rows, filled = packing.pack_documents(spark, folder).collect(), {}
    want = {(d, k // 2048, k, len(ids[k:k + 2048]), _sum(ids[k:k + 2048])) for d, ids in _ids(0).items()
            for k in range(0, len(ids), 2048)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 40)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(150)}
    vectors |= {i: vectors[1] for i in range(60, 75)} | {7: None, 8: [float("nan")] * 8, 9: [None] * 8, 10: [1.0, 2.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    got = topk.top_products(topk.whole_vectors(table, "vec_id", "embedding"), F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))) for i, v in vectors.items() if i not in (7, 8, 9)}
    want = set()
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_top_products_with_repeated_rows(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows + rows[:1] * 2 + rows[-1:] * 5, "vec_id long, embedding array<double>").repartition(3)
    got = topk.top_products(topk.whole_vectors(table, "vec_id", "embedding"), F.col("vec_id") == 1).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_toxic_grams_beside_a_word_with_a_null_character():
    # Made up for the test: a text with U+0000 inside a word, next to others.
    texts = ["broken\0word here", "an awful insult", "kind words"]
    row, gram = toxicity.text_grams(pa.array(texts, pa.large_string()))
    for k, text in enumerate(texts[1:], 1):
        alone = toxicity.text_grams(pa.array([text], pa.large_string()))[1]
        assert gram[row == k].tolist() == alone.tolist()


def test_every_sure_gram_is_a_feature(spark):
    # Made up for the test: 300 words that stand for a wide toxic vocabulary.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("bcdfghjklm"), 7)) for _ in range(300)]
    rows = [(i, " ".join(words) if i % 2 else "a nice and quiet text", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    grams = np.unique(toxicity.word_grams(pa.array(words))[0])
    assert len(grams) > 1024 and np.isin(grams, model.features).all()
    scores = docs.select("toxic", toxicity.toxicity(docs, model).alias("score")).distinct().collect()
    assert all((r.score > 0.9) == (r.toxic == 1) for r in scores)


@pytest.mark.parametrize(("report", "label", "least"), [(quality.quality_report, "quality", 0.9), (toxicity.toxicity_report, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, small_dir, report, label, least):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", label)
    rows = report(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("report", [quality.quality_report, toxicity.toxicity_report])
def test_classifiers_without_labels_score_zero(spark, folder, report):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert {(r.score, r.predicted) for r in report(spark, folder).collect()} == {(0.0, 0)}


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p></p>", ""), ("just text &amp; more", "just text & more"), ("<p>a<p>b", "a b"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One <b>bo</b>ld\n word.<br>Two.</p></article>"
     "<div class='comments'><p>First!</p></div><footer>(c)</footer>", "Title One bold word. Two."),
    ("<div id=main><p>Long text stands here, with words.</p><aside>Ad</aside><form>Mail <input></form><p>More of it.</p></div>"
     "<div class=sidebar><ul><li><a>x</a><li><a>y</a></ul></div><script>var a='<p>no</p>'</script>",
     "Long text stands here, with words. More of it."),
])
def test_page_text(html, text):
    assert extraction.main_text(html) == text


def test_page_text_keeps_what_stands_beside_the_paragraphs():
    long = [f"Paragraph {k} tells at length what happened that day, and who was there to see it. " * 4 for k in range(10)]
    html = ("<body><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><article><h1>A heading of thirty letters</h1>"
            f"<p>A short lead.</p><div>{''.join(f'<p>{p}</p>' for p in long)}</div><aside>Advert</aside></article></body>")
    assert extraction.main_text(html) == " ".join(["A heading of thirty letters A short lead.", *(p.strip() for p in long)])


@pytest.mark.parametrize("wrapper", ["div class='content no-sidebar'", "div class='post has-comments'", "form id=page"])
def test_page_text_in_a_wrapper_named_like_an_aside(wrapper):
    html = (f"<body><{wrapper}><p>The article stands here, in more words than all the rest.</p><div class='related-posts'>"
            f"<p>More</p></div></{wrapper.split()[0]}><div class=site-footer>(c)</div></body>")
    assert extraction.main_text(html) == "The article stands here, in more words than all the rest."


def test_page_text_without_comments_longer_than_it():
    html = f"<body><div><p>A short article.</p></div><div id=comments><p>{'I think so too. ' * 50}</p></div></body>"
    assert extraction.main_text(html) == "A short article."


def test_word_hashes_tell_words_apart():
    words = ["", "a", "b", "a" * 8, "a" * 9, "a" * 64, "a" * 65, "a" * 66, "é", "\x00", "\x00\x00", "abcdefgh", "abcdefghabcdefgh"]
    found = word_hashes(pa.array(["x", *words, *words])[1:])
    assert len(set(found.tolist())) == len(words)
    assert (found[:len(words)] == found[len(words):]).all()


def test_forgotten_words_are_learnt_again(monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens, plain = WordTokens(tokenizer), Tokenizer.from_file(tokenizer)
    monkeypatch.setattr(tokens, "KEPT", 3)
    for text in ("one two three four five.", "one six", "five, six. six six"):
        ids, starts = tokens.ids(pa.array([text, ""], pa.large_string()))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and starts.tolist() == [0, len(ids), len(ids)]
