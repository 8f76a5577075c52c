"""Corpus-wide operators against brute force on small tables that the tests make up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellgrid.llm import decontamination, mixing, ngram_join, vector_search

WORDS = "amber birch cedar delta ember fjord grove harbor inlet jetty kelp lagoon marsh narrows ocean pier quay reef shoal tide".split()


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def _grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    n = min(5, len(words))
    return {tuple(words[i: i + n]) for i in range(len(words) - n + 1)} if words else set()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    base = [_text(rng, rng.choice([8, 60, 300])) for _ in range(40)]
    near = []
    for text in base[:15]:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    return [*base, *near, *base[:5], None, "", "?!", "?!", "one", "One.", "two words"]


@pytest.mark.parametrize("block_texts", [ngram_join.BLOCK_TEXTS, 3])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, corpus, block_texts):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block_texts)
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id LONG, text STRING")
    sets = [_grams(t) for t in corpus]
    links = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    root = list(range(len(corpus)))
    for _ in corpus:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(corpus))]
    got = ngram_join.similar_documents(docs, ["doc_id"]).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: len(x) for i, x in enumerate(links)}
    names = {r.class_key: min(x.doc_id for x in got if x.class_key == r.class_key) for r in got if r.class_key is not None}
    assert {r.doc_id: names.get(r.class_key, r.doc_id) for r in got} == dict(enumerate(root))


def test_texts_are_compared_once_and_only_if_they_share_a_band(spark):
    rng = random.Random(8)
    shared = _text(rng, 60)
    sets = [ngram_join.ngrams(f"{_text(rng, rng.choice([20, 30]))} {shared}") for _ in range(400)]
    bands = [ngram_join.band_hashes(x, 24, 5) for x in sets]
    texts = spark.createDataFrame([(i, len(x), b.tolist()) for i, (x, b) in enumerate(zip(sets, bands))], "key LONG, n INT, bands ARRAY<LONG>")
    compared = []
    for _, rows in ngram_join._meetings(texts, 0.8).toPandas().groupby("root"):
        here = np.array([[place in own for place in range(24)] for own in rows["places"]])
        keys = rows["key"].to_numpy()
        args = np.array([bands[k] for k in keys]), here, rows["upper"].to_numpy(), np.zeros(len(rows)), rows["n"].to_numpy(), 0.8
        compared += [tuple(sorted((keys[i], keys[j]))) for i, others in ngram_join.tile_pairs(*args) for j in others]
    near = lambda a, b: min(len(sets[a]), len(sets[b])) >= 0.8 * max(len(sets[a]), len(sets[b]))
    want = {(a, b) for a in range(400) for b in range(a + 1, 400) if (bands[a] == bands[b]).any() and near(a, b)}
    assert want and sorted(compared) == sorted(want)


def test_long_words_hash_alike_wherever_they_stand():
    word = "w" * (ngram_join._CHUNK + 5)
    text = " ".join(["a", word, "b c d", word, "e"])
    assert len(ngram_join.ngrams(word)) == 1 and (ngram_join.ngrams(f"? {word}") == ngram_join.ngrams(word)).all()
    assert (ngram_join.ngrams(f"{word} a b c d") == ngram_join.ngrams(f" {'!' * 99} {word} a b c d")).all() and len(ngram_join.ngrams(text)) == 3


def test_one_document_of_each_class_stays(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z"), (7, "other words here", "x"), (8, None, "x"), (7, "other words here", "x")]
    kept = ngram_join.one_of_each_class(spark.createDataFrame(rows, "doc_id LONG, text STRING, text_key STRING"))
    assert sorted(map(tuple, kept.collect())) == [(2, "a b c d e f", "y"), (7, "other words here", "x"), (8, None, "x")]


def test_an_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, source STRING")
    assert ngram_join.similar_documents(docs, ["doc_id"]).count() == 0
    assert mixing.mix(docs).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999, 128)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def _has_run(words, run):
    return any(words[i: i + len(run)] == run for i in range(len(words) - len(run) + 1))


@pytest.mark.parametrize("broadcast_shingles", [decontamination.BROADCAST_SHINGLES, 0])
def test_contained_items_equal_brute_force(spark, monkeypatch, broadcast_shingles):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast_shingles)
    rng = random.Random(5)
    items = [_text(rng, n) for n in (5, 12, 30, 60, 4, 3, 2)] + ["What is surface tension?", "buoyancy", None, "?!"]
    docs = [_text(rng, 400) + " " + item + ". " + _text(rng, 50) for item in items[:9]]
    half = " ".join(items[3].split()[:30])
    worn = items[3].split()
    worn[0] = worn[-1] = "changed"
    docs += [half, " ".join(worn).upper(), None, "", "short", "BUOYANCY!", "surface tension is what", docs[0], items[5], " ".join(items[5].split()[:2])]
    d = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id LONG, text STRING, item_id STRING")
    ids = [0, None, 2, None, *range(4, len(items))]
    i = spark.createDataFrame([*zip(ids, items), (0, items[0])], "item_id LONG, text STRING")
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    found = lambda x, y: split(y) and (_has_run(split(x), split(y)) if len(split(y)) < 5 else len(_grams(y) & _grams(x)) >= 0.8 * len(_grams(y)))
    for least in (1, 3):
        want = {(a, b) for a, x in enumerate(docs) for b, y in zip(ids, items) if found(x, y) and len(split(y)) >= least}
        got = decontamination.contained_items(d, i, ["doc_id", "item_id"], least_words=least).collect()
        assert {(r.doc_id, r._item_id) for r in got} == want and len(got) == len(want) and {r.item_id for r in got} == {"x"}
        clean = {r.doc_id for r in decontamination.without_items(d, i, least_words=least).collect()}
        assert clean == set(range(len(docs))) - {a for a, _ in want}
    assert decontamination.contained_items(d, i.limit(0), ["doc_id"]).count() == decontamination.contained_items(d.limit(0), i, ["doc_id"]).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (700, 6))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = vector_search.search(spark.createDataFrame(rows, "id LONG, vector ARRAY<LONG>"), F.col("id") % 50 == 0).collect()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        want = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        assert [(-r.score, r.id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0]), (1, [float("nan")]), (2, None), (3, [None]), (4, [float("inf")]), (5, [])]
    df = spark.createDataFrame(rows, "id LONG, v ARRAY<DOUBLE>")
    assert [r.id for r in df.where(vector_search.usable(F.col("v"))).collect()] == [0]


def test_targets_share_all_words():
    assert mixing.source_targets({"a": 100, "b": 100, "c": 100, None: 100}) == pytest.approx({"a": 2000 / 13, "b": 800 / 13, "c": 400 / 13, None: 2000 / 13})
    capped = mixing.source_targets({"a": 10, "b": 500, "c": 90})
    assert capped["a"] == 30 and sum(capped.values()) == pytest.approx(600)


def test_mix_comes_near_its_targets_and_agrees_with_itself(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 400), rng.choice(["a", "a", "a", "b", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    first = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again) and len(first) == 4000
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 400
        assert all(r.taken <= 3 * r.size for r in own)
    copies = {r.doc_id: r.copies for r in mixing.with_copies(docs).collect()}
    assert sum(copies.values()) > 0 and all(0 < c <= 3 for c in copies.values())
