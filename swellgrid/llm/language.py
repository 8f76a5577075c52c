"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams, and a
linear softmax turns that mean into language probabilities.  Since both steps
are linear, prediction needs only one small table of scores by n-gram bucket.
The model is trained by stochastic gradient descent on a bounded sample of
labelled rows, and a temperature fitted on rows that training has not seen
makes its probabilities honest enough to reject by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, slices, with_columns

UNKNOWN = "und"
#: Labelled rows that the model is fitted on, rows of each language at least, and n-grams drawn from each row.
SAMPLE_ROWS = 4000
LEAST_ROWS = 100
GRAMS_PER_ROW = 256
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 6
#: Characters of a text that are cut into n-grams at a time.
PART_CHARS = 1 << 16

_is_letter: np.ndarray | None = None


def subwords(text: str) -> np.ndarray:
    """Buckets of the letter pairs and triples of a text; empty if it has no letter."""
    parts = list(subword_parts(text))
    return np.concatenate(parts) if parts else np.empty(0, np.uint16)


def subword_parts(text: str) -> Iterator[np.ndarray]:
    """The same in parts, so that a long text takes little memory; a word between two parts counts as two."""
    for at in range(0, len(text), PART_CHARS):
        if len(part := _subwords(text[at: at + PART_CHARS])):
            yield part


def _subwords(text: str) -> np.ndarray:
    global _is_letter
    if _is_letter is None:
        _is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter[codes]
    if not letters.any():
        return np.empty(0, np.uint16)
    keep = letters.copy()
    keep[1:] |= letters[:-1]  # one space after each word
    keep[0] = True
    codes, letters = np.where(letters, codes, np.uint32(32))[keep], letters[keep]
    mixed = codes * np.uint32(0x9E3779B1)
    pairs = (mixed[:-1] ^ (codes[1:] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
    triples = (pairs[:-1] ^ (codes[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    return np.concatenate([pairs >> np.uint32(17), triples >> np.uint32(17)]).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """Scores by n-gram bucket (one column a language), and the fitted temperature."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        total, grams = np.zeros(len(self.languages)), 0
        for part in subword_parts(text or "") if self.languages else ():
            total += self.scores[part].sum(axis=0, dtype=np.float64)
            grams += len(part)
        if not grams:
            return UNKNOWN, 0.0
        logits = total / grams * self.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(grams: np.ndarray, labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit a model to rows of n-gram buckets (rows x GRAMS_PER_ROW) and their languages.

    A fifth of each language sets the temperature.  Rows of scarce languages
    are repeated, so that a few texts are enough to learn one.
    """
    languages = tuple(sorted(set(labels)))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32))
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(y))
    own = [order[y[order] == k] for k in range(len(languages))]
    held, fits = np.concatenate([x[: len(x) // 5] for x in own]), [x[len(x) // 5:] for x in own]
    least = min(LEAST_ROWS * 4 // 5, max(map(len, fits)))
    fit = np.concatenate([np.resize(x, max(least, len(x))) for x in fits])
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        fit = rng.permutation(fit)
        for at in range(0, len(fit), 32):
            rows = fit[at: at + 32]
            mean = embeddings[grams[rows]].mean(axis=1)
            p = _softmax(mean @ weights + bias)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = (p @ weights.T) * rate
            weights -= rate * mean.T @ p
            bias -= rate * p.sum(axis=0)
            flat = grams[rows].ravel()
            counts = np.repeat(back, grams.shape[1], axis=0)
            np.subtract.at(embeddings, flat, counts)
    scores = embeddings @ weights + bias
    logits = scores[grams[held]].mean(axis=1)
    if not len(held):
        return LanguageModel(languages, scores)

    def loss(t: float) -> float:
        return -np.log(_softmax(logits * t)[np.arange(len(held)), y[held]] + 1e-12).mean()

    return LanguageModel(languages, scores, float(min(np.geomspace(0.1, 10, 41), key=loss)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_sample(docs: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on about ``sample_rows`` of the usable rows with text and language.

    Rows are taken by a hash of id and text.  Each language has its share, but
    ``LEAST_ROWS`` at least, or all of its rows if it has fewer: the sample
    grows with the number of languages, not with the corpus.  Of each row,
    n-grams are drawn from all over its text.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train(np.empty((0, GRAMS_PER_ROW), np.int32), [])
    share = sample_rows / sum(counts.values())
    below = [(lang, int(min(1.0, max(share, LEAST_ROWS / n)) * (1 << 40))) for lang, n in counts.items()]
    limits = docs.sparkSession.createDataFrame(below, "lang string, below long")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(lang, subwords(text)) for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist())]
            found = [(lang, g[np.random.default_rng(len(g)).integers(0, len(g), GRAMS_PER_ROW)]) for lang, g in found if len(g)]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([x for x, _ in found], pa.string()),
                "grams": pa.array([g.astype(np.int32).tobytes() for _, g in found], pa.binary()),
            })

    chosen = labelled.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.col("below"))
    rows = sorted(chosen.select("lang", "text").mapInArrow(draw, "lang string, grams binary").collect())
    grams = np.frombuffer(b"".join(bytes(r.grams) for r in rows), np.int32).reshape(-1, GRAMS_PER_ROW)
    return train(grams, [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], min_confidence: float = 0.5,
             names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add the language, its probability and whether it is rejected to the kept columns of every row.

    Null texts and texts without a letter are ``und`` with score 0.  A row is
    rejected if its calibrated probability is below ``min_confidence``: the
    model is then likelier to be wrong than right.  A model without languages
    can't judge, so it rejects nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            new = (pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64()),
                   pa.array([bool(shared.value.languages) and p < min_confidence for _, p in found], pa.bool_()))
            yield with_columns(batch, keep, **dict(zip(names, new)))

    schema = docs.select(*keep, *(F.lit(x).alias(name) for x, name in zip(("", 0.0, False), names))).schema
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, schema)


def held_out() -> Column:
    """Rows that are kept from training: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the held-out rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    return identify(docs, fit_sample(docs, ~F.col("held_out")), ["doc_id", "held_out"])
