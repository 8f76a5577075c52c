"""SimHash near copies against all pairs, on texts and fingerprints that the tests make up."""

import random

import numpy as np
import pytest
import xxhash

from swellgrid.llm import simhash


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    """Smallest position that links of at most ``radius`` bits reach."""
    root = list(range(len(prints)))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    while True:
        new = [min(root[j] for j in np.flatnonzero(row)) for row in near]
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("text", ["", " \n", "One", "one  TWO", "a\tb\x0bc a b c", "Ä ä É x y z w", "w " * 70_000 + "end"])
def test_fingerprint_equals_plain_counting(text):
    assert simhash.fingerprint(text.encode()) == _plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3])
def test_masks_hide_every_set_of_positions(radius):
    masks = simhash.covering_masks(list(range(64)), radius)
    rng = random.Random(1)
    for _ in range(3000):
        flips = sum(1 << p for p in rng.sample(range(64), radius))
        assert any(not m & flips for m in masks)


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for start in sorted(prints)[:40]:
        for _ in range(rng.choice([1, 12])):  # chains that drift away from their start
            start ^= sum(1 << p for p in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(start)
    prints = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint LONG")
    at = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    root = list(range(len(prints)))
    links = [(at[r.a], at[r.b]) for r in simhash.near_links(frame, crowded=crowded).collect()]
    assert all(np.bitwise_count(prints[a] ^ prints[b]) <= 3 for a, b in links)
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == _components(prints, 3)


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    long = [" ".join(rng.choice("kelp reef tide quay shoal pier".split()) + str(rng.randrange(99)) for _ in range(400)) for _ in range(30)]
    texts = [*long, *(t + " end" for t in long[:20]), long[0].upper(), None, "", "one", "one", "?"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, fingerprint STRING")
    got = simhash.near_copies(docs, ["doc_id", "fingerprint"]).collect()
    prints = np.array([_plain_fingerprint(t) for t in texts], np.uint64)
    want = dict(enumerate(zip((f"{x:016x}" for x in prints), _components(prints, 3))))
    assert len(got) == len(rows) and {r.fingerprint for r in got} == {"x"}
    assert {r.doc_id: (r._fingerprint, r.component_id) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_an_empty_table(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id LONG, text STRING"), ["doc_id"]).count() == 0
