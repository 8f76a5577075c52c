"""Finding short benchmark items inside long documents.

Similarity of whole sets can't find forty words in twenty thousand, so the
search is by containment: the share of an item's word shingles that a document
has.  Items are partitioned by size, and each partition has its own MinHash
sketch: so many of an item's smallest shingle hashes that a document with
enough of the item's shingles must have one of them.  Documents are looked up
in the sketches shingle by shingle, and hits are verified on the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table, unused

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Shingles of all items together that may be broadcast, about 50 bytes each; larger benchmarks are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def shingles(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, repeats included."""
    firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(firsts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, n))))


def split_words(text: str) -> Column:
    """The words of a text in lower case."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def sketch_size(n: Column, containment: float = CONTAINMENT) -> Column:
    """Smallest hashes to keep of items with up to ``n`` shingles.

    A document that contains the share ``containment`` lacks fewer shingles
    than this, so it has at least one of them.
    """
    return (F.floor(n * (1 - containment) + 1e-9) + 1).cast("int")


def item_sets(items: DataFrame, least_words: int = 1) -> DataFrame:
    """Items with their distinct shingles: ``item_key``, ``item_id``, ``item`` and the ``run`` of words that a shingle has.

    An item of fewer than five words is one run of them all.
    """
    sized = items.select("item_id", split_words("text").alias("words")).where(F.size("words") >= max(1, least_words))
    long = F.when(F.size("words") >= SHINGLE_WORDS, shingles(F.col("words"), SHINGLE_WORDS)).otherwise(F.array(F.xxhash64("words")))
    sized = sized.select("item_id", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("run"), F.array_distinct(long).alias("item"))
    return sized.select(F.xxhash64("item", "item_id").alias("item_key"), "*").distinct()


def item_sketches(sets: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row (``probe``, ``item_key``) for every hash of each item's sketch.

    Sizes are partitioned by powers of two; an item's sketch is that of the
    largest size of its partition.
    """
    upper = F.least(F.size("item"), sketch_size(F.pow(2, F.ceil(F.log2(F.size("item").cast("double")))), containment))
    return sets.select("item_key", F.explode_outer(F.slice(F.array_sort("item"), F.lit(1), upper)).alias("probe"))


def contained_items(docs: DataFrame, items: DataFrame, keep: list[str], containment: float = CONTAINMENT, least_words: int = 1) -> DataFrame:
    """Pairs of documents and the items they contain, once each, with the share of the item's shingles.

    ``docs`` has ``text`` and the kept columns; the result adds ``item_id``
    and ``containment``.  An item of fewer than five words must occur as it
    stands; items below ``least_words`` are left out.  Null texts, texts
    without words and empty tables match nothing.
    """
    spark = docs.sparkSession
    sets = publish(spark, item_sets(items, least_words), "item-sets")
    total = sets.agg(F.sum(F.size("item")), F.collect_set("run")).first()
    sketches = publish(spark, item_sketches(sets, containment), "item-sketches")
    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    runs = sorted({SHINGLE_WORDS, *total[1]})
    if (total[0] or 0) <= BROADCAST_SHINGLES:
        met = _with_shingles(rows, runs).select("*", F.explode_outer("shingles").alias("probe")).join(F.broadcast(sketches), "probe")
        hits = met.join(F.broadcast(sets), "item_key")
    else:
        hits = _shuffled_hits(rows, sketches, runs).join(sets, "item_key")
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    names = [unused(keep, n) for n in ("item_id", "containment")]
    found = hits.select("kept", F.col("item_id").alias(names[0]), share.alias(names[1])).where(F.col(names[1]) >= containment).distinct()
    return found.select(*(F.col("kept")[c].alias(c) for c in keep), *names)


def _with_shingles(rows: DataFrame, runs: list[int]) -> DataFrame:
    """Replace ``text`` by the distinct ``shingles`` of its words, for each length of run.

    Unnest them with ``explode_outer``: before a plain ``explode``, Spark adds
    a filter that would split the text again for every word.
    """
    worded = rows.withColumn("words", split_words("text")).where(F.size("words") >= runs[0]).drop("text")
    every = [shingles(F.col("words"), n) for n in runs]
    return worded.withColumn("shingles", F.array_distinct(F.concat(*every) if len(every) > 1 else every[0])).drop("words")


def _shuffled_hits(rows: DataFrame, sketches: DataFrame, runs: list[int]) -> DataFrame:
    """Documents with the items whose sketches they meet, found by a shuffle of single shingles.

    Only a text's key goes with each shingle.  Full sets are joined to the
    pairs that met, so none is repeated for every shingle of its text.
    """
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    probes = _with_shingles(keyed.select("text_key", "text"), runs).select("text_key", F.explode_outer("shingles").alias("probe"))
    met = publish(rows.sparkSession, probes.join(sketches, "probe").select("text_key", "item_key").distinct(), "item-meetings")
    return _with_shingles(keyed.join(met, "text_key"), runs)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, least_words: int = 1) -> DataFrame:
    """The documents that contain no item of ``least_words`` words or more, with all their columns."""
    key = unused(docs.columns, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    found = contained_items(keyed.select(key, "text"), items, [key], containment, least_words).select(key).distinct()
    return keyed.join(publish(docs.sparkSession, found, "contaminated"), key, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contained_items(docs, items, ["doc_id"])
