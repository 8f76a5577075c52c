"""Near copies by SimHash fingerprints, with no pair missed.

A fingerprint has 64 bits; near copies differ in few.  Covering hashing finds
them: every bit position gets a label, and each table hides the positions
whose labels are orthogonal to the table's own.  However a few differing
positions are labelled, some table hides all of them, so the two fingerprints
look equal there and meet in one bucket.  Crowded buckets are dealt out again
by the same scheme over the hidden positions, which bounds every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table, slices, unused, with_columns
from .components import connected_components

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
#: Fingerprints of a bucket that are compared as they are; larger ones are dealt out again.
CROWDED = 512
_CHUNK = 1 << 15


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's runs of ``n`` words, repeats included; zero without a word.

    Letters A to Z count as small ones.  A text of fewer words is one run.  A
    bit is set where over half of the runs' XXH64 hashes (seed 42) have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[: len(words) - n])]
    ones, hashed = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        part = slice(at, at + _CHUNK)
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[part], ends[n - 1:][part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, keep: list[str], name: str = "fingerprint") -> DataFrame:
    """The kept columns and the fingerprint (long) of every row's ``text``; null texts count as empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            prints = np.array([fingerprint(x or b"") for x in batch.column(text).to_pylist()], np.uint64)
            yield with_columns(batch, keep, **{name: pa.array(prints.view(np.int64))})

    text = unused(keep, "text")
    source = docs.select(*keep, F.col("text").cast("binary").alias(text))
    return source.mapInArrow(sketch, docs.select(*keep, F.lit(0).cast("long").alias(name)).schema)


def covering_masks(positions: list[int], radius: int = RADIUS) -> list[int]:
    """Bits that each table compares, so that any ``radius`` of the positions are hidden together in one of them.

    Labels are the non-zero vectors of ``radius + 1`` bits.  So few labels
    can't span that space, hence some vector is orthogonal to them all.
    """
    labels = range(1, 1 << (radius + 1))
    label = {p: labels[i % len(labels)] for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (label[p] & v).bit_count() % 2) for v in labels]


def _long(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _buckets(fingerprint: Column, seed: Column, masks: list[int]) -> Column:
    """One bucket (long) a mask: fingerprints that agree in its bits share it."""
    return F.array(*(F.xxhash64(seed, F.lit(i), fingerprint.bitwiseAND(F.lit(_long(m)))) for i, m in enumerate(masks)))


def spanning_links(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Pairs within the radius that connect all fingerprints that such pairs connect.

    Each one is compared only with those that nothing has reached yet.
    """
    links, apart = [], prints
    while len(apart) > 1:
        reached, apart = [apart[0]], apart[1:]
        while reached and len(apart):
            one = reached.pop()
            near = np.bitwise_count(apart ^ one) <= radius
            if near.any():
                links += [(one, other) for other in apart[near]]
                reached += list(apart[near])
                apart = apart[~near]
    return links


def _link_buckets(radius: int):
    """Link the fingerprints of each bucket; rows come sorted by bucket."""

    def links_of(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
        sizes = np.diff(edges)
        first = np.array(edges[:-1])[sizes == 2]
        near = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= radius]
        more = [x for i in np.flatnonzero(sizes > 2) for x in spanning_links(prints[edges[i]: edges[i + 1]], radius)]
        pairs = np.concatenate([np.stack([prints[near], prints[near + 1]], 1), np.array(more, np.uint64).reshape(-1, 2)]).view(np.int64)
        return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(buckets, buckets[-1]))
            if whole:
                yield links_of(buckets[:whole], prints[:whole])
                buckets, prints = buckets[whole:], prints[whole:]
        if len(buckets):
            yield links_of(buckets, prints)

    return link


def near_links(prints: DataFrame, radius: int = RADIUS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all those connected within the radius."""
    spark = prints.sparkSession
    masks = covering_masks(list(range(BITS)), radius)
    inner = [covering_masks([p for p in range(BITS) if not m >> p & 1], radius) for m in masks]
    dealt = prints.select("fingerprint", F.posexplode(_buckets(F.col("fingerprint"), F.lit(0), masks)).alias("table", "bucket"))
    sizes = publish(spark, dealt.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "simhash-buckets")
    met = publish(spark, dealt.join(sizes, "bucket"), "simhash-meetings")
    again = F.lit(None).cast("array<long>")
    for i, hidden in enumerate(inner):
        again = F.when(F.col("table") == i, _buckets(F.col("fingerprint"), F.col("bucket"), hidden)).otherwise(again)
    spread = met.where(F.col("members") > crowded).select("fingerprint", F.explode(again).alias("bucket"))
    rows = met.where(F.col("members") <= crowded).select("fingerprint", "bucket").unionByName(spread)
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_link_buckets(radius), "a long, b long")


def near_copies(docs: DataFrame, keep: list[str], id_column: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """The ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``docs`` has ``text``, the kept columns and an id.  Rows whose fingerprints
    differ in at most ``radius`` bits are linked, and a component is named by
    the smallest id that links reach.  Null and empty texts have fingerprint
    zero and are linked by it like any other.  A component without any id has
    a null name; repeated rows stay; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    kept = list(dict.fromkeys([*keep, id_column]))
    names = [unused(kept, n) for n in ("fingerprint", "component_id", "print_key")]
    sketched = publish(spark, with_fingerprints(docs, kept, names[0]), "simhash-fingerprints")
    prints = publish(spark, sketched.groupBy(F.col(names[0]).alias("fingerprint")).agg(F.min(id_column).alias("least")), "simhash-distinct")
    links = publish(spark, near_links(prints.select("fingerprint"), radius), "simhash-links")
    roots = prints.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    roots = publish(spark, roots, "simhash-roots")
    least = roots.groupBy("root").agg(F.min("least").alias(names[1]))
    named = publish(spark, roots.join(least, "root").select(F.col("fingerprint").alias(names[2]), names[1]), "simhash-components")
    digits = F.lower(F.lpad(F.hex(names[0]), 16, "0")).alias(names[0])
    return sketched.join(named, F.col(names[0]) == F.col(names[2])).select(*keep, digits, names[1])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near copies."""
    return near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"])
