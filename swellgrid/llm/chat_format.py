"""Chat training sequences that hold shared openings once.

Conversations are put in the order of their turns, so those that begin alike
are neighbours.  Each run of neighbours becomes a prefix tree, written depth
first into sequences of token ids: a turn that several conversations share is
there once.  Position ids follow a token's own conversation, and the intervals
that a turn attends to are its ancestors and itself.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import SLICE_BYTES

#: Tokens after which a sequence takes no further conversation, besides the opening that it shares.
SEQUENCE_TOKENS = 8192

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SCHEMA = pa.schema([
    ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss", pa.list_(_SPAN)),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(_SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())]))),
])
_DDL = ("token_ids array<int>, position_ids array<int>, loss array<struct<start:int,end:int>>, "
        "turns array<struct<start:int,end:int,attends:array<struct<start:int,end:int>>>>, conversations array<struct<conv_id:long,turn:int>>")


def escape(text: str) -> str:
    """Make a text free of control strings: each ``<|`` gets a backslash, and one more where it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class _Sequence:
    tokens: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    loss: list[dict] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    #: Turns from the root to the latest leaf, with their numbers.
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """Opening turns that a conversation shares with the latest one."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        return shared

    def full(self, turns: list[tuple[str, str]], limit: int) -> bool:
        """Whether the sequence has reached its limit without the opening that it shares with a conversation."""
        if len(self.conversations) >= limit or len(self.tokens) < limit:
            return len(self.conversations) >= limit
        shared = self.shared(turns)
        opening = self.turns[self.path[shared - 1][1]]["attends"] if shared else []
        return len(self.tokens) - sum(x["end"] - x["start"] for x in opening) >= limit

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encode) -> None:
        shared = self.shared(turns)
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.turns[self.path[-1][1]]["attends"] if self.path else []
            start = len(self.tokens)
            position = sum(x["end"] - x["start"] for x in above)
            head, body = encode(f"{_OPEN}{_escape_role(role)}\n"), encode(escape(text))
            self.tokens += [*head, *body, *encode(_CLOSE)]
            if role == "assistant" and body:
                self.loss.append({"start": start + len(head), "end": start + len(head) + len(body)})
            end = len(self.tokens)
            self.positions += range(position, position + end - start)
            joined = above and above[-1]["end"] == start
            attends = [*above[:-1], {"start": above[-1]["start"], "end": end}] if joined else [*above, {"start": start, "end": end}]
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": end, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1] if self.path else -1})

    def batch(self) -> pa.RecordBatch:
        row = (self.tokens, self.positions, self.loss, self.turns, self.conversations)
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _SCHEMA)], schema=_SCHEMA)


def _packed(conversations: Iterable[tuple[int | None, list[tuple[str, str]]]], encode, limit: int) -> Iterator[_Sequence]:
    """Sequences of neighbouring conversations; a long opening is there once for a bounded group of them."""
    sequence = _Sequence()
    for conv_id, turns in conversations:
        if sequence.full(turns, limit):
            yield sequence
            sequence = _Sequence()
        sequence.add(conv_id, turns, encode)
    if sequence.conversations:
        yield sequence


class _Encoder:
    """Token ids of template parts and texts; template parts are remembered."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts: dict[str, list[int]] = {}

    def __call__(self, text: str) -> list[int]:
        if len(text) > 40:
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        if text not in self._parts:
            if len(self._parts) > 10_000:
                self._parts.clear()
            self._parts[text] = self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._parts[text]

    def decode(self, ids: Iterable[int]) -> str:
        return self._tokenizer.decode(list(ids), skip_special_tokens=False)


def format_conversations(rows: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as training sequences.

    A sequence has token and position ids, the intervals of assistant text
    that count for the loss, each turn's own interval with those it attends
    to, and its conversations with their last turn.  Turns go by number, those
    with equal numbers by role and text; repeated rows stay.  Null roles and
    texts count as empty, and a row without a ``conv_id`` is a conversation by itself.
    A conversation longer than a sequence stays whole, and those that share its
    opening may follow it there.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.unionByName(rows.where("conv_id IS NULL").select("conv_id", F.array(turn).alias("turns")))
    ordered = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            (conv_id, [(t["role"], t["text"]) for t in turns])
            for batch in batches for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()))
        for sequence in _packed(conversations, _Encoder(spec), sequence_tokens):
            yield sequence.batch()

    return ordered.mapInArrow(pack, _DDL)


def _read_sequence(row: dict, decode) -> Iterator[tuple[int | None, str, list[dict], list[str]]]:
    """Conversations of a sequence, joined from its turns; each token is decoded once."""
    tokens, said = row["token_ids"], {x["start"]: x["end"] for x in row["loss"]}
    loss_starts, read = sorted(said), []
    for turn in row["turns"]:
        start, end = turn["start"], turn["end"]
        at = bisect_left(loss_starts, start)
        spoken = loss_starts[at: at + 1] if at < len(loss_starts) and loss_starts[at] < end else []
        cuts = [start, *(x for s in spoken for x in (s, said[s])), end]
        parts = [decode(tokens[a:b]) for a, b in zip(cuts, cuts[1:])]
        formatted = "".join(parts)
        read.append((formatted, [{"role": r, "text": t} for r, t in read_turns(formatted)], [unescape(parts[1])] if spoken else []))
    starts = [turn["start"] for turn in row["turns"]]
    for conversation in row["conversations"]:
        spans = row["turns"][conversation["turn"]]["attends"] if conversation["turn"] >= 0 else []
        path = [x for s in spans for x in read[bisect_left(starts, s["start"]): bisect_left(starts, s["end"])]]
        yield conversation["conv_id"], "".join(x[0] for x in path), [t for x in path for t in x[1]], [t for x in path for t in x[2]]


def read_conversations(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode every conversation from its sequence: ``formatted`` text, ``turns`` and ``loss_texts``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    schema = "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_texts array<string>"
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.string(), pa.list_(turn), pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["conv_id", "formatted", "turns", "loss_texts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _Encoder(spec).decode
        for sequences in batches:
            for i in range(sequences.num_rows):
                rows, chars = [], 0
                for row in _read_sequence(sequences.slice(i, 1).to_pylist()[0], decode):
                    rows.append(row)
                    chars += len(row[1])
                    if chars >= SLICE_BYTES:
                        yield batch(rows)
                        rows, chars = [], 0
                if rows:
                    yield batch(rows)

    return sequences.mapInArrow(read, schema)


def conversation_digests(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back, and give sizes and digests of what was read."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = F.array_join("loss_texts", "")
    return read_conversations(format_conversations(rows, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
