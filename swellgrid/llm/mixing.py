"""Mixing sources to target weights by balanced sampling.

Every document of a source is owed the same number of copies, target words
over source words.  The whole part is given to all; the rest is an inclusion
probability, which the cube method settles to 0 or 1: it moves three open
probabilities at a time along the one direction that changes neither the
expected words nor the expected documents, until one of them is settled.
Groups of documents are settled apart, what stays open in them is settled
together, and a landing problem of at most two documents a source remains.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from itertools import cycle, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table, slices, unused, with_columns
from .key_bitmap import key_bitmap, may_hold

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents settled in one group, and groups whose open rests are settled together.
GROUP_ROWS = 1024
GROUPS_TOGETHER = 512
_OPEN = 1e-9


def source_targets(words: dict[str | None, int], weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Share all words among the sources by weight, at most ``most`` times a source's own.

    Weights repeat over the sources in code point order, null last.  What a
    full source can't take is shared again among the others by weight.
    """
    weight = dict(zip(sorted(words, key=lambda s: (s is None, s or "")), cycle(weights)))
    target, rest = {}, float(sum(words.values()))
    open_ = dict(weight)
    while open_:
        unit = rest / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most * words[s]]
        if not full:
            return target | {s: w * unit for s, w in open_.items()}
        for s in full:
            target[s] = float(most * words[s])
            rest -= target[s]
            del open_[s]
    return target


def settle(sizes: Sequence[float], chances: Sequence[float], rng: random.Random, land: bool = False) -> list[float]:
    """Settle inclusion probabilities to 0 or 1, keeping their sum and their sum of words.

    At most two stay open; ``land`` rounds these to the nearest word total.
    """
    p, live = list(chances), []

    def settled(i: int) -> bool:
        if _OPEN < p[i] < 1 - _OPEN:
            return False
        p[i] = float(round(p[i]))
        return True

    for i in range(len(p)):
        if settled(i):
            continue
        live.append(i)
        if len(live) < 3:
            continue
        a, b, c = (sizes[j] for j in live)
        move = (b - c, c - a, a - b)
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - p[j]) / m if m > 0 else p[j] / -m for j, m in zip(live, move) if m)
        down = min(p[j] / m if m > 0 else (1 - p[j]) / -m for j, m in zip(live, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for j, m in zip(live, move):
            p[j] += step * m
        live = [j for j in live if not settled(j)]
    if land and live:
        miss = lambda ends: abs(sum(sizes[j] * (e - p[j]) for j, e in zip(live, ends)))
        for j, e in zip(live, min(product((0.0, 1.0), repeat=len(live)), key=miss)):
            p[j] = e
    return p


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; a null text has none.

    White space is ASCII, which no other character's UTF-8 bytes contain, so
    words are counted on the bytes of all texts at once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(len(texts), np.int64)
    octets = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    word = (octets != 32) & ((octets < 9) | (octets > 13))
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = word[first]
    return np.diff(np.searchsorted(np.flatnonzero(begins), ends))


def mix(docs: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """How many copies the mix takes of every document.

    ``docs`` has ``text``, ``source`` and the kept columns.  The result adds
    ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words times copies).  Groups and random choices follow from the rows
    themselves, so reruns agree however the input is partitioned.  Null and
    empty texts have no words; a source without words has target 0, and its
    documents are not taken.  A null source is a source of its own.
    """
    spark = docs.sparkSession
    salted = docs.select(*keep, "source", F.xxhash64(*keep, "text").alias("salt"), "text")
    known = [c for c in salted.columns if c != "text"]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield with_columns(batch, known, size=pa.array(count_words(batch.column("text")), pa.int64()))

    sized = publish(spark, salted.mapInArrow(sizes, salted.drop("text").withColumn("size", F.lit(0).cast("long")).schema), "mix-sizes")
    sources = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    target = source_targets({s: r.words for s, r in sources.items()}, weights)
    plan = spark.createDataFrame(
        [(s, r.words, target[s], round(target[s] / r.words, 12) if r.words else 0.0, math.ceil(r.n / GROUP_ROWS)) for s, r in sources.items()],
        "of string, source_size long, target double, owed double, groups long",
    )
    owed = sized.join(plan, sized["source"].eqNullSafe(plan["of"])).drop("of").withColumns({
        "whole": F.floor("owed"), "chance": F.col("owed") - F.floor("owed"), "part": F.pmod("salt", "groups"),
    })

    def settle_group(land: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["salt", "size"], kind="stable")
            rng = random.Random(int(rows["salt"].iloc[0]))
            return rows.assign(chance=settle(rows["size"].tolist(), rows["chance"].tolist(), rng, land))
        return run

    is_open, groups = (F.col("chance") > 0) & (F.col("chance") < 1), max((math.ceil(r.n / GROUP_ROWS) for r in sources.values()), default=1)
    done = [owed.where(~is_open)]
    left = owed.where(is_open)
    while True:
        left = publish(spark, left.groupBy("source", "part").applyInPandas(settle_group(groups == 1), left.schema), "mix-settled")
        done.append(left.where(~is_open))
        if groups == 1:
            break
        groups = math.ceil(groups / GROUPS_TOGETHER)
        left = left.where(is_open).withColumn("part", F.floor(F.col("part") / GROUPS_TOGETHER))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return rows.select(*keep, "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def with_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The documents that the mix takes, with ``copies``; repeated rows are taken alike.

    One bitmap for each number of copies holds the rows that have it.  A row
    found in a single one has that number, so only rows that collide with
    others are shuffled and looked up by a join.
    """
    spark = docs.sparkSession
    key, copies = unused(docs.columns, "row_key"), unused(docs.columns, "copies")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    mixed = mix(keyed.select(F.col(key).alias("row_key"), "source", "text"), ["row_key"], weights)
    owed = publish(spark, mixed.groupBy(F.col("row_key").alias(key)).agg(F.max("copies").alias(copies)), "mix-copies")
    numbers = [r[0] for r in owed.select(copies).distinct().collect()]
    shared = spark.sparkContext.broadcast([(n, key_bitmap(owed.where(F.col(copies) == n), key)) for n in sorted(numbers)])

    def look_up(clear: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(key).to_numpy()
                found, number = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
                for n, bitmap in shared.value:
                    held = may_hold(bitmap, keys)
                    found += held
                    number[held] = n
                wanted = (found == 1) & (number > 0) if clear else found > 1
                yield batch.append_column(copies, pa.array(number)).filter(pa.array(wanted))
        return run

    schema = keyed.withColumn(copies, F.lit(0).cast("long")).schema
    clear, unclear = (keyed.mapInArrow(look_up(x), schema) for x in (True, False))
    joined = unclear.drop(copies).join(owed.where(F.col(copies) > 0), key)
    return clear.select(*docs.columns, copies).unionByName(joined.select(*docs.columns, copies))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
