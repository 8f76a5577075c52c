"""Periodic runs of words, such as a phrase said over and over, found on a grammar of the texts.

The most frequent pairs of neighbouring symbols become new symbols, round by
round, until every text is a single one (Re-Pair).  A run lies across the seam
of the smallest symbol that covers it, so each symbol is searched there once,
however often the texts repeat it.  What is found is carried over to all its
positions; of overlapping finds with one period, the longest is the run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices, unused, with_columns

#: A run has at least so many words, and repeats its period so often.
LEAST_WORDS, LEAST_EXPONENT = 6, 4
#: Text bytes whose words share a grammar; a longer text has its own.
GRAMMAR_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _apart(rank: np.ndarray) -> np.ndarray:
    """Positions to replace: those that outrank both neighbours, and every other one where equal ranks follow each other."""
    edges = np.flatnonzero(np.diff(rank)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(rank)]])
    top = rank[starts]
    flanked = np.concatenate([[0], top, [0]])
    best = (top > flanked[:-2]) & (top > flanked[2:])
    sizes = (ends - starts)[best]
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return (np.repeat(starts[best], sizes) + offset)[offset % 2 == 0]


def grammar(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Replace pairs round by round; each round gives the places of its new symbols.

    ``words`` are numbered from zero, ``text`` tells whose they are.  A round
    gives start, seam and end of every place, and the number of its symbol.
    Many frequent pairs are replaced at once where they don't touch.
    """
    symbols, starts, ends, free = words.astype(np.int64), np.arange(len(words)), np.arange(len(words)) + 1, int(words.max(initial=0)) + 1
    while len(symbols):
        joined = text[1:] == text[:-1]
        open_ = np.concatenate([joined, [False]]) | np.concatenate([[False], joined])
        symbols, starts, ends, text = symbols[open_], starts[open_], ends[open_], text[open_]
        if not len(symbols):
            return
        inside = np.flatnonzero(text[1:] == text[:-1])
        pairs, pair, times = np.unique(symbols[inside] * free + symbols[inside + 1], return_inverse=True, return_counts=True)
        shuffled = (pairs.astype(np.uint64) * _BASE >> np.uint64(44)).astype(np.int64)
        rank = np.zeros(len(symbols) - 1, np.int64)
        rank[inside] = np.where(times > 1, (times << 20) + shuffled, 1)[pair]
        number = np.zeros(len(rank), np.int64)
        number[inside] = pair
        at = _apart(rank)
        yield starts[at], ends[at], ends[at + 1], number[at]
        symbols[at], ends[at], free = free + number[at], ends[at + 1], free + len(pairs)
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, starts, ends, text = symbols[stay], starts[stay], ends[stay], text[stay]


class RunSearch:
    """Looks for runs across the seams of symbols, over one array of words."""

    def __init__(self, words: np.ndarray, least_words: int, least_exponent: int):
        self.words, self.least_words, self.exponent = words, least_words, least_exponent
        self.powers = np.full(len(words) + 1, _BASE)
        self.powers[:1] = 1
        self.powers = np.multiply.accumulate(self.powers)
        values = np.random.default_rng(1).integers(0, 1 << 63, int(words.max(initial=0)) + 1, np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values[words] * self.powers[:-1], dtype=np.uint64)])

    def _candidates(self, starts: np.ndarray, seams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(symbol, period, place) where two periods on one side of a seam may repeat each other across it.

        A run of four periods has two of them on one side.  Hashes sort out
        nearly all others; survivors are compared word by word later.
        """
        found, most = [], (ends - starts) // self.exponent
        for left, room in ((True, seams - starts), (False, ends - seams)):
            tries = np.minimum(room // 2, most)
            symbol = np.repeat(np.arange(len(tries)), tries)
            period = np.arange(1, len(symbol) + 1) - np.repeat(np.cumsum(tries) - tries, tries)
            place = seams[symbol] - (2 * period if left else 1)
            for step in (0, 1):
                same = self.words[place + step * period] == self.words[place + (step + 1) * period]
                symbol, period, place = symbol[same], period[same], place[same]
            sums = self.sums
            same = (sums[place + period + 1] - sums[place]) * self.powers[period] == sums[place + 2 * period + 1] - sums[place + period]
            found.append((symbol[same], period[same], place[same]))
        symbol, period, place = map(np.concatenate, zip(*found))
        order = np.lexsort((period, symbol))
        return symbol[order], period[order], place[order]

    def across(self, starts: np.ndarray, seams: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(symbol, start, end, period) of the runs across each seam, as far as the symbol reaches."""
        symbols, periods, places = self._candidates(starts, seams, ends)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(symbols)) + 1, [len(symbols)]])
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            symbol, period, place = int(symbols[a]), periods[a:b], places[a:b]
            start, end = int(starts[symbol]), int(ends[symbol])
            while len(period):
                q, at = int(period[0]), int(place[0])
                breaks = np.flatnonzero(self.words[start: end - q] != self.words[start + q: end]) + start
                i = int(np.searchsorted(breaks, at))
                first = int(breaks[i - 1]) + 1 if i else start
                last = (int(breaks[i]) if i < len(breaks) else end - q) + q
                if last - first >= max(self.least_words, self.exponent * q) and last > at + 2 * q:
                    yield symbol, first, last, q
                # Multiples of a period are no periods of their own.
                other = (period % q != 0) | (place < first) | (place + 2 * period >= last)
                other[0] = False
                period, place = period[other], place[other]


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """Start, end and period of every run, by start and then period.

    A run is a stretch of one text's words that its smallest period repeats
    often enough, and that no neighbouring word continues.
    """
    search, found = RunSearch(words, least_words, least_exponent), [np.empty((0, 3), np.int64)]
    for starts, seams, ends, number in grammar(words, text):
        long = np.flatnonzero(ends - starts >= least_words)
        order = long[np.argsort(number[long], kind="stable")]
        first = np.flatnonzero(np.diff(number[order], prepend=-1))
        after = np.append(first[1:], len(order))
        one = order[first]
        for i, start, end, period in search.across(starts[one], seams[one], ends[one]):
            moved = starts[order[first[i]: after[i]]] - starts[one[i]]
            found.append(np.stack([start + moved, end + moved, np.full(len(moved), period)], 1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    runs = runs[reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, keep: list[str], least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """The runs of every row's ``text``, and the text without their repetitions.

    The result has the kept columns, ``runs`` (``start`` as a word's number,
    ``length`` and ``period`` in words; by start, then period) and
    ``collapsed``: the words, joined by one space, without those that a run
    holds after its first period.  Words are what stands between ASCII blanks.
    Null and empty texts have no runs and an empty rest; repeated rows stay.
    """
    if least_exponent < 4:
        raise ValueError("runs of fewer than four periods are not searched")
    text_name = unused(keep, "text")
    names = [unused(keep, n) for n in ("runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_name, GRAMMAR_BYTES):
            texts = [(x or b"").split() for x in batch.column(text_name).to_pylist()]
            numbers = defaultdict(count().__next__)
            sizes = np.array([len(t) for t in texts])
            words = np.fromiter((numbers[w] for t in texts for w in t), np.int32, sizes.sum())
            firsts = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(texts)), sizes)
            runs = find_runs(words, owner, least_words, least_exponent)
            ends = np.searchsorted(owner[runs[:, 0]] if len(runs) else runs[:, 0], np.arange(len(texts)), "right")
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            stays = np.cumsum(change[:-1]) == 0
            spans, rest, at = [], [], 0
            for text, first, end in zip(texts, firsts.tolist(), ends.tolist()):
                spans.append([{"start": s - first, "length": e - s, "period": p} for s, e, p in runs[at:end].tolist()])
                rest.append(b" ".join([text[i] for i in np.flatnonzero(stays[first: first + len(text)])] if end > at else text))
                at = end
            yield with_columns(batch, keep, **{names[0]: pa.array(spans, pa.list_(_RUN)), names[1]: pa.array(rest, pa.binary())})

    source = docs.select(*keep, F.col("text").cast("binary").alias(text_name))
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    schema = docs.select(*keep, none.alias(names[0]), F.lit(b"").alias(names[1])).schema
    return source.mapInArrow(find, schema).select(*keep, names[0], F.col(names[1]).cast("string").alias(names[1]))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document: its runs' number, the longest run, and digests of all runs and of the text without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, ["doc_id"]).withColumn("top", longest)
    length, period = F.col("top.length"), -F.col("top.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
