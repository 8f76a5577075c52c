"""Similarity join on word n-grams: all documents whose Jaccard similarity reaches a threshold.

MinHash signatures are cut into bands, and only band hashes are shuffled.
Equal sets are one text from the start.  Texts of about the same size that
share a band are candidates of each other and are compared once, on their full
n-gram sets.  Bands led by the same text mostly hold the same texts, so they
meet in one place.  Large meetings are cut into tiles, so none is ever written
out as pairs or held by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table, slices, unused, with_columns
from .components import connected_components
from .key_bitmap import key_bitmap, may_hold

NGRAM = 5
SIMILARITY = 0.8
#: Share of pairs right at the threshold that the bands must bring together.
RECALL = 0.9999
MOST_HASHES = 128
#: Texts and bytes of n-gram sets that a block aims at; two blocks make a tile.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 12 << 20

#: Characters hashed at a time.
_CHUNK = 1 << 18
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows that reach the recall with the fewest chance meetings, within so many hashes."""
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64, for one chunk of characters."""
    if "up" not in _tables:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(_CHUNK, np.uint64(base))
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["up"], _tables["down"]


def _word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's characters.  Chunks are hashed by themselves, and a word's parts are added up."""
    up, down = _powers()
    words = np.zeros(len(starts), np.uint64)
    for at in range(0, len(codes), _CHUNK):
        chunk = codes[at: at + _CHUNK]
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(chunk))
        if first == last:
            continue
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * up[: len(chunk)], out=sums[1:])
        begin, end = np.maximum(starts[first:last] - at, 0), np.minimum(ends[first:last] - at, len(chunk))
        parts = (sums[end] - sums[begin]) * down[begin]
        if starts[first] < at:
            parts[:1] *= np.uint64(pow(_BASE, int(at - starts[first]), 1 << 64))
        words[first:last] += parts
    return _mix(words)


def ngrams(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words, in lower case and without punctuation.

    A text of fewer words has one run of them all; one without a word has none.
    """
    if "word" not in _tables:
        _tables["word"] = np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _tables["word"][codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = _word_hashes(codes, starts, ends)
    n = min(n, len(words))
    runs = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        runs = runs * _M1 + words[k: len(words) - n + 1 + k]
    return np.unique(_mix(runs))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash values of a set, folded into one hash a band."""
    rng = np.random.default_rng(bands * 1000 + rows)
    flips = rng.integers(0, 1 << 32, bands * rows, np.uint32)
    factors = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, ((short[at: at + 1024, None] ^ flips) * factors).min(axis=0), out=least)
    out = np.arange(1, bands + 1, dtype=np.uint64) * _M2
    for column in least.reshape(bands, rows).T:
        out = _mix(out ^ column) + np.uint64(1)
    return out.view(np.int64)


def _sketches(docs: DataFrame, keep: list[str], bands: int, rows: int) -> DataFrame:
    """For each row: a key of its text, a key of its n-gram set (null if empty), the set's size and band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sizes, hashes = [], [], []
            for text in batch.column("text").to_pylist():
                grams = ngrams(text)
                sizes.append(len(grams))
                keys.append(int(_mix(grams ^ np.uint64(len(grams))).sum().astype(np.int64)) if len(grams) else None)
                hashes.append(band_hashes(grams, bands, rows) if len(grams) else [])
            yield with_columns(batch, [*keep, "text_key"], key=pa.array(keys, pa.int64()), n=pa.array(sizes, pa.int32()), bands=pa.array(hashes, pa.list_(pa.int64())))

    source = docs.select(*keep, "text", F.xxhash64("text").alias("text_key"))
    schema = source.drop("text").select("*", F.lit(0).cast("long").alias("key"), F.lit(0).alias("n"), F.array(F.lit(0).cast("long")).alias("bands")).schema
    for name in ("key", "n", "bands"):
        schema[name].nullable = True
    return source.mapInArrow(sketch, schema)


def tile_pairs(bands: np.ndarray, here: np.ndarray, upper: np.ndarray, block: np.ndarray, sizes: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of a tile, with the later ones to compare it with.

    Those share a band with it, and the first such band meets ``here``, so no
    other tile compares the pair.  Sizes too far apart can't be similar.
    """
    across = block.min() != block.max()
    for i in range(len(bands) - 1):
        same = bands[i + 1:] == bands[i]
        wanted = same.any(axis=1) & here[i, same.argmax(axis=1)] & ~(upper[i + 1:] & upper[i])
        wanted &= np.minimum(sizes[i + 1:], sizes[i]) >= similarity * np.maximum(sizes[i + 1:], sizes[i]) - 1e-9
        if across:
            wanted &= block[i + 1:] != block[i]
        if wanted.any():
            yield i, np.flatnonzero(wanted) + i + 1


def _compare_tile(similarity: float):
    """Compare the texts of one tile.

    Gives each text the number of linked documents (``links``), and the pairs
    (``key``, ``other``) that connect what is linked.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["low"].iloc[0] != rows["high"].iloc[0] and rows["block"].nunique() == 1:
            return pd.DataFrame({"key": [], "links": [], "other": []})
        keys, copies, block, upper = (rows[c].to_numpy() for c in ("key", "copies", "block", "upper"))
        bands = np.stack(rows["bands"].to_list())
        here = np.zeros(bands.shape, bool)
        for i, places in enumerate(rows["places"]):
            here[i, places] = True
        sizes = rows["grams"].str.len().to_numpy() // 8
        _, number = np.unique(np.frombuffer(b"".join(rows["grams"]), np.uint64), return_inverse=True)
        sets = np.split(number.astype(np.int32), np.cumsum(sizes)[:-1])
        flags = np.zeros(number.max() + 1, np.int32)
        links, group, joined = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
        for i, others in tile_pairs(bands, here, upper, block, sizes, similarity):
            flags[sets[i]] = 1
            lengths = sizes[others]
            shared = np.add.reduceat(flags[np.concatenate([sets[j] for j in others])], np.cumsum(lengths) - lengths)
            flags[sets[i]] = 0
            linked = others[shared >= similarity * (lengths + sizes[i] - shared) - 1e-9]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            for other in np.unique(group[linked]):
                if other != group[i]:
                    joined.append((keys[i], keys[other]))
                    group[group == other] = group[i]
        return pd.DataFrame({
            "key": [*keys, *(a for a, _ in joined)], "links": [*links, *(0 for _ in joined)],
            "other": pd.array([*(pd.NA for _ in keys), *(b for _, b in joined)], "Int64"),
        })

    return compare


def similar_documents(docs: DataFrame, keep: list[str], similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class and the number of similar documents of every row.

    ``docs`` has ``text`` and the kept columns.  The result has these, a
    ``text_key`` (the text's xxhash64), ``class_key``, and ``n_links``: the
    other documents whose n-gram sets reach the similarity, copies included.
    Documents connected by such links share a class.  Null texts and texts
    without a word have no links and a null class.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(similarity, recall)
    sketches = publish(spark, _sketches(docs, keep, bands, rows), "ngram-sketches")
    texts = publish(spark, sketches.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first("bands").alias("bands")), "ngram-texts")

    members = _meetings(texts, similarity)
    sets = publish(spark, _gram_sets(docs, members.select("key").distinct().join(texts, "key").select("key", "copies", "bands", "text_key")), "ngram-sets")
    compared = publish(spark, _tiles(members).join(sets, "key").groupBy("root", "low", "high")
                       .applyInPandas(_compare_tile(similarity), "key long, links long, other long"), "ngram-compared")
    classes = connected_components(compared.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    facts = publish(spark, texts.select("key", "copies").join(links, "key", "left").join(classes, F.col("key") == F.col("node"), "left").select(
        "key", F.coalesce("root", "key").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "ngram-facts")
    return sketches.select(*keep, "text_key", "key").join(facts, "key", "left").select(*keep, "text_key", "class_key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _meetings(texts: DataFrame, similarity: float) -> DataFrame:
    """Where each text meets others that share a band: one row a text and meeting (``root``).

    ``places`` are the numbers of the text's bands that meet there.
    """
    spark = texts.sparkSession
    banded = texts.select("key", "n", F.posexplode("bands").alias("place", "band"))
    shared = publish(spark, banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band"), "ngram-shared-bands")
    # Similar texts are in the same class of sizes or in adjacent ones: each text
    # is compared in its own class and, as an upper one, in the class below.
    size_class = F.floor(F.log("n") / math.log(1.0001 / similarity))
    met = publish(spark, banded.join(shared, "band").select(
        "band", "place", "key", "n", F.posexplode(F.array(size_class, size_class - 1)).alias("upper", "size_class")
    ).withColumn("upper", F.col("upper") == 1), "ngram-bands-met")
    # The leader is the text with the least hash, so bands of mostly the same texts tend to have the same one.
    leaders = met.groupBy("band", "size_class").agg(
        F.min(F.xxhash64("key", "size_class")).alias("root"), F.count("*").alias("members"), F.min("upper").alias("all_upper")
    ).where("members > 1 and not all_upper").select("band", "size_class", "root")
    return publish(spark, met.join(leaders, ["band", "size_class"]).groupBy("root", "key", "upper").agg(
        F.first("n").alias("n"), F.collect_list("place").alias("places")), "ngram-meetings")


def _tiles(members: DataFrame) -> DataFrame:
    """Deal the texts of each meeting into blocks, and every two blocks into a tile.

    Blocks have about as many texts and bytes as they aim at.  In very large
    meetings they grow with the square root, so that their number doesn't get
    out of hand, but never beyond the bytes.
    """
    sizes = publish(members.sparkSession, members.groupBy("root").agg(F.count("*").alias("members"), (8 * F.sum("n")).alias("bytes")), "ngram-meeting-sizes")
    blocks = F.ceil(F.greatest(F.col("members") / F.greatest(F.lit(float(BLOCK_TEXTS)), 3 * F.sqrt("members")), F.col("bytes") / BLOCK_BYTES))
    placed = members.join(sizes, "root").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    return placed.withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "key", "root", "upper", "places", "block", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"))


def _gram_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full n-gram sets of the wanted texts, one row a key.

    A bitmap of fixed size tells most other documents apart before their texts
    are shuffled; the join then keeps the wanted ones alone.
    """
    wanted = publish(docs.sparkSession, wanted, "ngram-wanted")
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(wanted, "text_key"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column("text_key").to_numpy())))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield with_columns(batch, ["key", "copies", "bands"], grams=pa.array([ngrams(x).tobytes() for x in batch.column("text").to_pylist()], pa.binary()))

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(likely, "text_key long, text string")
    single = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    return single.join(wanted, "text_key").select("key", "copies", "bands", "text").mapInArrow(build, "key long, copies long, bands array<long>, grams binary")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """Keep one document of every class: that with the smallest ``doc_id``, and all without a class.

    Rows with the same text are one; their row with the smallest id stays.
    """
    spark = docs.sparkSession
    classed = similar_documents(docs.select("doc_id", "text"), ["doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    chosen = classed.where("class_key is not null").groupBy("class_key").agg(first).select(F.col("first.text_key").alias("chosen"))
    chosen = publish(spark, chosen.unionByName(classed.where("class_key is null").select(F.col("text_key").alias("chosen")).distinct()), "ngram-chosen")
    key = unused(docs.columns, "text_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    single = docs.groupBy(F.xxhash64("text").alias(key)).agg(F.min_by(F.struct(*docs.columns), order).alias("row"))
    return single.join(chosen, F.col(key) == F.col("chosen"), "left_semi").select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class (its smallest document id) and number of similar documents of every document."""
    classed = publish(spark, similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]), "ngram-classes")
    names = publish(spark, classed.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id")), "ngram-class-ids")
    return classed.join(names, "class_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
