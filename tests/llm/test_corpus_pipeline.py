"""The pipeline's stages over a small corpus that the tests make up, odd rows included."""

import random

import pytest

import corpus_pipeline
from swellgrid.session import new_output_dir

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, text_key STRING, size STRING"
STAGES = dict(corpus_pipeline.STAGES)
ITEM = "which of these seven harbours has the deepest water at the lowest tide of the year"


def _text(rng, letters, n=80):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(n))


def _row(i, text, lang="x", source="web"):
    return i, text, lang, source, None if text is None else len(text), "kept", "kept"


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(4)
    rows = [_row(i, _text(rng, "aeioumnlk" if i % 2 else "zxcvbpqwy"), "xy"[i % 2], rng.choice(["web", "book", None])) for i in range(300)]
    plain = _text(rng, "aeioumnlk")
    rows += [
        _row(1000, plain), _row(1001, plain), _row(1002, plain + " more"), _row(1003, _text(rng, "aeioumnlk") + f" {ITEM}. " + _text(rng, "aeioumnlk")),
        _row(1004, _text(rng, "aeioumnlk") + " write to made.up@mail.example now"), _row(1005, None), _row(1006, ""), _row(1007, "12 34 !"),
        _row(None, _text(rng, "aeioumnlk"), None, None), rows[0], _row(1008, _text(rng, "aeioumnlk", 60_000)),
    ]
    folder = new_output_dir(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "short")], "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_every_stage_does_its_own_work_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = _ids(docs)
    gone = {
        "language identification": [1005, 1006, 1007],
        "near duplicates": [0, 1001, 1002],
        "benchmark decontamination": [1003],
        "personal data": [],
    }
    for name, ids in gone.items():
        kept = STAGES[name](spark, docs, folder)
        want = list(every)
        for i in ids:
            want.remove(i)
        assert kept.columns == docs.columns and _ids(kept) == want, name
    masked = STAGES["personal data"](spark, docs, folder).where("doc_id = 1004").first()
    assert masked["text"].endswith(" write to [EMAIL] now") and masked["n_chars"] == len(masked["text"])


def test_the_whole_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    found = set(_ids(mixed))
    assert found and not found & {1001, 1002, 1003, 1005, 1006, 1007}
    assert {r["text_key"] for r in mixed.collect()} == {"kept"} and all(0 < r["copies"] <= 3 for r in mixed.collect())


def test_an_empty_corpus_stays_empty(spark, folder):
    empty = new_output_dir(spark, "test-no-corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
