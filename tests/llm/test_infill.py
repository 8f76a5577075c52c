"""Fill-in-the-middle texts against plain slicing, on texts that the tests make up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellgrid.llm import infill

TEXTS = [
    None, "", "\n", "one line", "one\ntwo\n", "\n\nä🌊b\r\nlast", "with <S> inside\nand more", "ends with <\n>S>\nS\n<", "same\nrow\n", "same\nrow\n",
    "x" * 3000 + "\n" + "ab\n" * 4000 + "tail", "".join("w" * (i * i % 977) + "\n" for i in range(3000)),
]


def _plain(doc_id, text, seed=7, share=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i: i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    return (len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else (len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


@pytest.mark.parametrize("error", [1, 8, 127, 1000])
def test_index_gives_every_offset(error):
    rng = np.random.default_rng(error)
    for steps in ([], [5], [3] * 5000, rng.integers(1, 100, 5000), rng.integers(1, 4, 300) ** 9, [1] * 200 + [10**9] + [1] * 200):
        offsets = np.concatenate([[0], np.cumsum(steps)]).astype(np.int64)
        index = infill.fit(offsets, error)
        assert [index.offset(i) for i in range(len(offsets))] == offsets.tolist()
        assert np.abs(index.residuals.astype(int)).max() <= error
    assert len(infill.fit(np.arange(0, 30_000, 3)).ranks) == 1


def test_texts_equal_plain_slicing_and_are_restored(spark):
    rows = [*((i, t, "kept") for i, t in enumerate(TEXTS * 8)), (None, "no id\nhere\n", "kept")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, form STRING")
    got = infill.infill(docs, ["doc_id", "form"], seeds=(7, 8), cut_percent=80).withColumn("back", infill.restored(form="_form")).collect()
    want = {(i, seed): (*_plain(i, t, seed, 80), t or "") for i, t, _ in rows for seed in (7, 8)}
    assert len(got) == len(want) and {r.form for r in got} == {"kept"}
    assert {(r.doc_id, r.seed): (r.n_units, r._form, r.prefix_chars, r.middle_chars, r.formatted, r.back) for r in got} == want
    assert {v[1] for v in want.values()} == {"plain", "psm", "spm"}


def test_other_units_and_marks(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a bb  ccc d ").alias("text"))
    marks = ("[pre]", "{suf}", "(mid)")
    got = infill.infill(docs, ["doc_id"], unit=rb"[^ ]* +", marks=marks).withColumn("back", infill.restored(marks=marks)).collect()
    assert {r.back for r in got} == {"a bb  ccc d "} and {r.prefix_chars for r in got} == {0, 2, 6, 10, 12} and {r.n_units for r in got} == {4}
    with pytest.raises(ValueError):
        infill.infill(docs, ["doc_id"], marks=("<a", "a<", "b"))


def test_digests_of_documents(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["kelp ", "é", "\n", "reef"]) for _ in range(rng.randrange(60)))) for i in range(60)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = {(i, *(p := _plain(i, t))[:4], sha(p[4]), sha(t)) for i, t in rows}
    assert set(map(tuple, infill.document_infills(spark, str(tmp_path)).collect())) == want


def test_an_empty_table(spark):
    assert infill.infill(spark.createDataFrame([], "doc_id LONG, text STRING"), ["doc_id"]).count() == 0
