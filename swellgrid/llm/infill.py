"""Fill-in-the-middle training texts, cut at the ends of lines.

A text is cut into prefix, middle and suffix between units (lines, unless
another pattern is given).  Where unit number i ends is answered by a learned
index: straight segments, each within a fixed error of all offsets it covers,
predict the offset, and the stored residual corrects it exactly.  One index
serves every cut of a text, however many variants are drawn from it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, slices, unused, with_columns

LINE = rb"[^\n]*\n|[^\n]+"
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percent of texts that are cut, and of those, that start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50
SEED = 7
#: Bytes by which a segment may miss an offset: residuals fit in one byte.
ERROR = 127


@dataclass(frozen=True)
class RankIndex:
    """Offsets by rank: segments (first rank, offset there, slope) and a residual for every rank."""

    ranks: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def offset(self, rank: int) -> int:
        """The exact offset of a rank."""
        i = int(np.searchsorted(self.ranks, rank, "right")) - 1
        return _predict(self.offsets[i], self.slopes[i], rank - self.ranks[i]) + int(self.residuals[rank])


def _predict(offset, slope, steps):
    return offset + np.rint(slope * steps).astype(np.int64)


def fit(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit segments to rising offsets, each as long as one line through its first point stays within the error.

    Every further point narrows the slopes that still reach all points so far;
    a segment ends where none is left.
    """
    ranks, slopes, start, reach = [], [], 0, 64
    while start < len(offsets):
        rise = offsets[start + 1: start + 1 + reach] - offsets[start]
        steps = np.arange(1, len(rise) + 1)
        low, high = np.maximum.accumulate((rise - error + 0.5) / steps), np.minimum.accumulate((rise + error - 0.5) / steps)
        fits = int(np.searchsorted(low > high, True))
        if fits == reach and start + 1 + reach < len(offsets):
            reach *= 4
            continue
        ranks.append(start)
        slopes.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
        start, reach = start + 1 + fits, max(64, 2 * fits)
    ranks, slopes = np.array(ranks), np.array(slopes)
    owner = np.repeat(np.arange(len(ranks)), np.diff([*ranks, len(offsets)]))
    residuals = offsets - _predict(offsets[ranks][owner], slopes[owner], np.arange(len(offsets)) - ranks[owner])
    return RankIndex(ranks, offsets[ranks], slopes, residuals.astype(np.int8 if error < 128 else np.int64))


def unit_ends(text: bytes, unit: re.Pattern) -> np.ndarray:
    """Offsets between the units of a text: zero, then the end of every unit."""
    if unit.pattern == LINE:
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        return np.concatenate([[0], ends, [len(text)] if text and text[-1] != 10 else []]).astype(np.int64)
    return np.array([0, *(m.end() for m in unit.finditer(text))], np.int64)


def infill(docs: DataFrame, keep: list[str], id_column: str = "doc_id", seeds: tuple[int, ...] = (SEED,), unit: bytes = LINE,
           marks: tuple[str, str, str] = MARKS, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Training texts for infilling: one row for every row of ``docs`` and every seed.

    The result has the kept columns and: ``seed``; ``n_units``; ``form``
    (``psm``: prefix, suffix, middle; ``spm``: suffix first; ``plain``: not
    cut); ``prefix_chars`` and ``middle_chars`` (null if plain); and
    ``formatted``, the text to train on.  Cuts depend on the seed and the id
    alone, so reruns agree.  Texts that hold a mark stay plain, so a cut text
    can always be put together again (see ``restored``), and so do empty and
    null ones.  Null ids draw as an empty string; repeated rows are all kept.
    """
    for mark in marks:
        if len(mark) < 2 or any(mark[0] in m[1:] for m in marks) or len(set(marks)) < 3:
            raise ValueError("marks must differ, and none may hold another's first character further on")
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)
    units, any_mark = re.compile(unit), re.compile(b"|".join(re.escape(m.encode()) for m in marks))
    id_name, text_name = unused(keep, "id"), unused(keep, "text")

    def variants(text: bytes, name: str) -> Iterator[tuple]:
        ends = unit_ends(text, units)
        index, n, whole = fit(ends), len(ends) - 1, not text or any_mark.search(text)
        for seed in seeds:
            digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
            first, second, cut, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
            if whole or cut % 100 >= cut_percent:
                yield seed, n, "plain", None, None, text
                continue
            a, b = (index.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            if order % 100 < suffix_first_percent:
                form, out = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
            else:
                form, out = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
            yield seed, n, form, len(prefix.decode("utf-8", "replace")), len(middle.decode("utf-8", "replace")), b"".join(out)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_name):
            rows = [v for text, name in zip(batch.column(text_name).to_pylist(), batch.column(id_name).to_pylist()) for v in variants(text or b"", name or "")]
            kept = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), len(seeds)))) if len(seeds) != 1 else batch
            new = {name: pa.array(values, kind) for (name, kind), values in zip(types.items(), zip(*rows))}
            yield with_columns(kept, keep, **new)

    types = {unused(keep, name): kind for name, kind in (
        ("seed", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("formatted", pa.binary()))}
    source = docs.select(*keep, F.col(id_column).cast("string").alias(id_name), F.col("text").cast("binary").alias(text_name))
    sql = ("long", "long", "string", "long", "long", "binary")
    schema = source.select(*keep, *(F.lit(None).cast(kind).alias(name) for name, kind in zip(types, sql))).schema
    *others, formatted = types
    return source.mapInArrow(cut, schema).select(*keep, *others, F.col(formatted).cast("string").alias(formatted))


def restored(formatted: str = "formatted", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, from a training text and its form."""
    parts = F.split(F.col(formatted), "|".join(re.escape(m) for m in marks), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
            .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(formatted)))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as an infilling text: form, lengths, and digests of the training text and of the text read back from it."""
    cut = infill(read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"])
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("formatted", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
