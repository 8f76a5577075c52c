"""Token counts of whole texts without a shuffle of their pieces.

A byte-level BPE tokenizer splits a text into pieces and encodes each one by
itself, so a text has as many tokens as its pieces together.  Piece lengths
are looked up in two tiers: a broadcast table of the pieces that are frequent
in all texts, and a cache in each Python worker that encodes what the table
lacks.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import read_table, slices, with_columns

#: Pieces in the first tier, and how many a task reports for it.  Both change
#: the speed only: a piece that is missing there is encoded.
FREQUENT_PIECES = 32_768
TASK_PIECES = 8_192
#: Pieces that a worker remembers before it starts again from the first tier,
#: and the most characters of a piece that is remembered at all.
CACHE_PIECES = 400_000
PIECE_CHARS = 64

_RULE = r"'(?:s|t|re|ve|m|ll|d)| ?[%s]+| ?[%s]+| ?[^%s]+|[%s]+(?![^%s])|[%s]+"
_LETTER, _NUMBER, _SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
#: The byte-level split rule for Latin-1 texts, which the faster matcher handles, and for all others.
_LATIN_PIECES = re.compile(_RULE % (_LETTER, _NUMBER, _SPACE + _LETTER + _NUMBER, _SPACE, _SPACE, _SPACE))
_PIECES = regex.compile(_RULE % (r"\p{L}", r"\p{N}", r"\s\p{L}\p{N}", r"\s", r"\s", r"\s"))


@lru_cache(maxsize=1)
def _disputed() -> regex.Pattern:
    """Letters and numbers that only some Unicode versions know, so that splitters may differ on them."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    new = [c for c in known if unicodedata.category(c) == "Cn"]
    return regex.compile(f"[{''.join(new)}]" if new else "(?!)")


def pieces(text: str) -> list[str] | None:
    """The pieces that a byte-level tokenizer splits a text into; None where that depends on the Unicode version."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return None if _disputed().search(text) else _PIECES.findall(text)
    return _LATIN_PIECES.findall(text)


class PieceLengths(dict):
    """Token count by piece; a missing piece is encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int = CACHE_PIECES):
        super().__init__(frequent)
        self._tokenizer, self._frequent, self._limit = tokenizer, frequent, limit + len(frequent)

    def __missing__(self, piece: str) -> int:
        n = len(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= PIECE_CHARS:
            if len(self) >= self._limit:
                self.clear()
                self.update(self._frequent)
            self[piece] = n
        return n


def _splits_by_bytes(spec: dict) -> bool:
    """Whether the tokenizer splits texts by the rule above and joins nothing across pieces."""
    split = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
    )


def _load(spec: str) -> tuple[Tokenizer, re.Pattern | None]:
    """The tokenizer, and the pattern of its added tokens in a text."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, re.compile("|".join(added)) if added else None


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row of ``docs``; the text itself is left out.

    Counts equal those of the ``tokenizers`` library without begin, end,
    padding or truncation; strings of added tokens inside a text count as the
    library takes them.  Null and empty texts have no bytes and no tokens.
    Texts that hold added tokens, or letters newer than some Unicode tables,
    go to the library whole, as do all texts of a tokenizer that splits by
    another rule.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    by_piece = _splits_by_bytes(json.loads(spec))
    keep = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs.select(text), spec) if by_piece else {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, added = _load(spec)
        lengths = PieceLengths(tokenizer, frequent.value)
        for batch in slices(batches, text):
            n_bytes, n_tokens = [], []
            for value in batch.column(text).to_pylist():
                value = value or ""
                n_bytes.append(len(value.encode()))
                parts = pieces(value) if by_piece and not (added and added.search(value)) else None
                if parts is None:
                    n_tokens.append(len(tokenizer.encode(value, add_special_tokens=False).ids))
                else:
                    n_tokens.append(sum(map(lengths.__getitem__, parts)))
            yield with_columns(
                batch, keep, n_bytes=pa.array(n_bytes, pa.int64()), n_tokens=pa.array(n_tokens, pa.int64()),
                over_limit=pa.array([n > max_tokens for n in n_tokens], pa.bool_()),
            )

    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit(False).alias("over_limit")).schema
    return docs.select(*keep, text).mapInArrow(count, schema)


def _most_frequent(texts: DataFrame) -> DataFrame:
    """The commonest pieces of all texts, with their counts (``piece``, ``n``).

    Each task counts its own pieces and reports the most frequent, so no text
    or single piece is shuffled.  A full count drops its rarer half, which
    makes counts near the end of the list approximate.
    """

    (name,) = texts.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in slices(batches, name):
            for text in batch.column(0).to_pylist():
                seen.update(pieces(text or "") or ())
                if len(seen) > CACHE_PIECES:
                    seen = Counter(dict(seen.most_common(CACHE_PIECES // 2)))
        top = [(piece, n) for piece, n in seen.most_common(TASK_PIECES) if len(piece) <= PIECE_CHARS]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    counts = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)


def _frequent(texts: DataFrame, spec: str) -> dict[str, int]:
    """Token counts of the commonest pieces."""
    lengths = PieceLengths(_load(spec)[0], {})
    return {row.piece: lengths[row.piece] for row in _most_frequent(texts).collect()}


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is over 512 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
