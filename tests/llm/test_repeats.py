"""Periodic runs against a search by definition, on texts that the tests make up."""

import hashlib
import random

import numpy as np
import pytest

from swellgrid.llm import repeats


def _has_period(words, q):
    return all(a == b for a, b in zip(words, words[q:]))


def _plain_runs(words):
    """Every stretch that repeats its smallest period four times, and can't grow."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q) and not any(_has_period(words[at: end + q], p) for p in range(1, q)):
                out.append((at, end + q - at, q))
            at = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(4)
    for n in range(150):
        letters = "abcde"[: rng.choice([1, 2, 2, 3, 5])]
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = words[at: at + size] * rng.randrange(2, 9)
        yield words[:400]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from (list(fibonacci[-1]), list("a" * 257), list(("a" * 9 + "b") * 9), list("ab" * 50 + "ba" * 50), [], ["a"] * 5, ["a"] * 6)


def test_runs_equal_the_definition(spark):
    texts = list(_texts())
    docs = spark.createDataFrame([(i, " ".join(t), "kept") for i, t in enumerate(texts)], "doc_id LONG, text STRING, runs STRING").coalesce(2)
    got = {r.doc_id: r for r in repeats.periodic_runs(docs, ["doc_id", "runs"]).collect()}
    assert len(got) == len(texts) and sum(len(r._runs) for r in got.values()) > 100
    for i, words in enumerate(texts):
        want = _plain_runs(words)
        assert [tuple(r) for r in got[i]._runs] == want
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped) and got[i].runs == "kept"


def test_digests_with_odd_rows(spark):
    texts = [None, "", " \t", "x\x0by\rz", "É É\nÉ É É É end", "a b a b a b a b c c c c c c c c", "a b a b a b a b c c c c c c c c"]
    docs = spark.createDataFrame(list(zip([*range(6), 5], texts)), "doc_id LONG, text STRING")
    got = repeats.run_digests(docs).collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    want = [(0, *none, sha("")), (1, *none, sha("")), (2, *none, sha("")), (3, *none, sha("x y z")), (4, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("É end")),
            *[(5, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))] * 2]
    assert sorted(map(tuple, got)) == want
    assert repeats.run_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [np.zeros(400_000, np.int64), np.arange(400_000) % 7000, np.arange(400_000) // 2])
def test_long_texts_take_little_time(words):
    n, (q, size) = len(words), {0: (1, 1), 1: (7000, 7000), 2: (0, 0)}[int(words.max() > 0) + int(words.max() > 7000)]
    runs = repeats.find_runs(words.astype(np.int32), np.zeros(n, np.int64))
    assert runs.tolist() == ([[0, n, q]] if q else [])
