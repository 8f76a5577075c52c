"""Personal data in texts: fixed formats first, then what stands in the same contexts.

Emails, addresses, card and phone numbers in their standard formats are the
seeds.  The words around them make lexical patterns.  A graph links patterns
to the identifier-like strings seen in them, and is scored in rounds: a
pattern is as good as the share of its instances that belong to one kind, and
an unknown string is as likely of that kind as the patterns it appears in
allow.  Strings that reliable patterns mark are seeds of the next round, where
they can make further patterns reliable, until a round finds no more.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import publish
from .batches import read_table, slices, unused, with_columns

KINDS = ("email", "ip", "card", "phone")
#: Seeds a pattern needs; least share of one kind among its instances; and least
#: belief in an unknown string.
LEAST_SEEDS = 5
LEAST_SHARE = 0.8
LEAST_BELIEF = 0.9

#: An email is found from its at sign, and an address from the start of a run of
#: digits, so that long runs without either are passed over once.
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
#: The rest of an email from its at sign on, where that or a dot is spelled out: ``(at)mail.example``, `` at mail dot example``.
_LABEL, _DOT = r"(?:[^\W_]|-){1,63}", r"(?: ?[(\[{<] ?dot ?[)\]}>] ?| dot |_dot_)"
_SPELLED = re.compile(rf"(?:[(\[{{<] ?at ?[)\]}}>] ?{_LABEL}(?:\.|{_DOT})|_at_{_LABEL}(?:\.|{_DOT})|(?: at |@){_LABEL}{_DOT}){_LABEL}(?:(?:\.|{_DOT}){_LABEL})*", re.I)
#: A piece with a digit or an at sign between blanks and separators, the part of it between punctuation, and a field name before a value.
_PIECE = r"[^\s,;|=&<>\"'`\u2018-\u201f\xab\xbb]"
_TOKEN = re.compile(rf"(?<!{_PIECE}){_PIECE}*[0-9@]{_PIECE}*")
_FIELD = re.compile(r"(?![0-9A-Fa-f]{1,4}:)[^\W\d_]+:(?!//)")
_CORE = re.compile(r"[^\W_](?:\S*[^\W_])?")
_WORD = re.compile(r"[^\W\d_]+")
_LEAST_CHARS, _LEAST_DIGITS = 7, 5

_SPANS = "array<struct<kind:int,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
_UNKNOWN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("instance", pa.int64()), ("patterns", pa.list_(pa.string()))]))
_SEEDS = pa.list_(pa.struct([("kind", pa.int32()), ("instance", pa.int64()), ("patterns", pa.list_(pa.string()))]))
_FOUND = f"spans {_SPANS}, seeds array<struct<kind:int,instance:long,patterns:array<string>>>, unknown array<struct<start:int,end:int,instance:long,patterns:array<string>>>"


def passes_luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    for sign in _DOMAIN.finditer(text):
        before = text[max(after, text.rfind("@", after, sign.start()) + 1): sign.start()]
        if length := len(before) - len(before.rstrip(_LOCAL)):
            yield sign.start() - length, sign.end()
            after = sign.end()


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers in their standard formats, by kind and position."""
    if not _MARKED.search(text):
        return []
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    found = []
    if "@" in text:
        found += [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the two words before it, and one on either side."""
    before = _WORD.findall(text[max(0, start - 60): start].lower())[-2:]
    after = _WORD.findall(text[end: end + 30].lower())[:1]
    return [*([" ".join(before) + " _"] if len(before) == 2 else []), *([f"{before[-1]} _ {after[0]}"] if before and after else [])]


def _instance(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.lower().encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with blanks in place of the spans."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    for rest in _SPELLED.finditer(text):
        before = text[max(after, rest.start() - 65): rest.start()].removesuffix(" ")
        if name := before[len(before.rstrip(_LOCAL)):].lstrip("._%+-"):
            yield max(after, rest.start() - 65) + len(before) - len(name), rest.end()
            after = rest.end()


def unknown_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Identifier-like strings outside the known spans, each piece between separators by itself."""
    rest = _without(text, [(s, e) for _, s, e in known])
    out = list(_spelled_emails(rest))
    if not _MARKED.search(rest):
        return out
    rest = _without(rest, out)
    for token in _TOKEN.finditer(rest):
        core = _CORE.search(rest, *token.span())
        if core and (name := _FIELD.match(rest, *core.span())):
            core = _CORE.search(rest, name.end(), core.end())
        if not core or len(value := core.group()) < _LEAST_CHARS:
            continue
        if "@" in value or sum(map(str.isdigit, value)) >= _LEAST_DIGITS:
            out.append(core.span())
    return sorted(out)


def mentions(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Standard spans, seeds and unknown strings with their patterns, for every row; null texts count as empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, seeds, unknown = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                known = standard_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
                seeds.append([{"kind": k, "instance": _instance(text[s:e]), "patterns": contexts(text, s, e)} for k, s, e in known])
                unknown.append([{"start": s, "end": e, "instance": _instance(text[s:e]), "patterns": contexts(text, s, e)} for s, e in unknown_spans(text, known)])
            yield with_columns(batch, [*keep, "text_key"], spans=pa.array(spans, _SPAN), seeds=pa.array(seeds, _SEEDS), unknown=pa.array(unknown, _UNKNOWN))

    source = docs.select(*keep, "text", F.xxhash64("text").alias("text_key"))
    schema = source.drop("text").schema
    for part in docs.sparkSession.createDataFrame([], _FOUND).schema:
        schema = schema.add(part)
    return source.mapInArrow(find, schema)


def reliable_patterns(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score the graph of patterns and instances; returns good patterns and the unknown instances believed in.

    An instance counts once in a pattern, however many copies of a text hold it.
    Only strings found reliable count as seeds later, never half-believed ones,
    so a mixed pattern can't talk itself into being good.  Every round but the
    last adds strings, and none is taken back.
    """
    spark = found.sparkSession
    seeds = found.select(F.inline("seeds")).select(F.explode("patterns").alias("pattern"), "instance", "kind")
    unknown = found.select(F.inline("unknown")).select(F.explode("patterns").alias("pattern"), "instance", F.lit(-1).alias("kind"))
    edges = publish(spark, seeds.unionByName(unknown).groupBy("pattern", "instance").agg(F.max("kind").alias("kind")), "pii-edges")
    # A pattern matters if it can have enough seeds one day, and has an unknown string to judge.
    totals = edges.groupBy("pattern").agg(F.count("*").alias("instances"), F.count_if(F.col("kind") < 0).alias("open"))
    totals = publish(spark, totals.where((F.col("instances") >= LEAST_SEEDS) & (F.col("open") > 0)).drop("open"), "pii-patterns")
    matter = edges.join(totals, "pattern", "left_semi")
    known = publish(spark, matter.where("kind >= 0").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")), "pii-seeds")
    open_ = publish(spark, matter.where("kind < 0").select("pattern", "instance"), "pii-open")
    believed = spark.createDataFrame([], "instance long, kind int")
    while True:
        learnt = open_.join(believed, "instance").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
        support = known.unionByName(learnt).groupBy("pattern", "kind").agg(F.sum("seeds").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
        scored = publish(spark, support.join(totals, "pattern").select("pattern", "kind", (F.col("seeds") / F.col("instances")).alias("share")), "pii-scores")
        doubt = F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6))))
        votes = open_.join(scored, "pattern").groupBy("instance", "kind").agg((1 - F.exp(doubt)).alias("belief"), F.max("share").alias("best"))
        sure = votes.where((F.col("belief") >= LEAST_BELIEF) & (F.col("best") >= LEAST_SHARE))
        likeliest = sure.groupBy("instance").agg(F.max_by("kind", F.struct("belief", -F.col("kind"))).alias("kind"))
        new = publish(spark, likeliest.join(believed, "instance", "left_anti"), "pii-believed")
        if new.isEmpty():
            return scored.where(F.col("share") >= LEAST_SHARE).select("pattern", "kind"), believed
        believed = believed.unionByName(new)


def discovered_spans(found: DataFrame) -> DataFrame:
    """Spans that only contexts reveal, by ``text_key``; texts without any are left out."""
    patterns, believed = reliable_patterns(found)
    unknown = found.where(F.size("unknown") > 0).select("text_key", F.inline("unknown")).select("text_key", "start", "end", "instance", F.explode("patterns").alias("pattern"))
    spans = unknown.join(patterns, "pattern").join(believed, ["instance", "kind"]).groupBy("text_key", "start", "end").agg(F.min("kind").alias("kind"))
    return publish(found.sparkSession, spans.groupBy("text_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered")), "pii-discovered")


def mask(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Other columns stay, but ``n_chars`` follows the new text where it exists.
    Overlapping spans are masked together, under the kind of the first.
    """
    found = publish(docs.sparkSession, mentions(docs, []), "pii-mentions")
    key, spans = unused(docs.columns, "text_key"), unused(docs.columns, "discovered")
    extra = discovered_spans(found).select(F.col("text_key").alias(key), F.col("discovered").alias(spans))
    joined = docs.withColumn(key, F.xxhash64("text")).join(extra, key, "left").drop(key)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = []
            for text, more in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist()):
                known = standard_spans(text or "") + [(x["kind"], x["start"], x["end"]) for x in more or ()]
                parts, at = [], 0
                for kind, start, end in sorted(known, key=lambda x: (x[1], -x[2])):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                    at = max(at, end)
                texts.append("".join(parts) + text[at:] if known else text)
            i = batch.schema.get_field_index("text")
            yield batch.set_column(i, "text", pa.array(texts, pa.string())).drop_columns([spans])

    masked = joined.mapInArrow(hide, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the standard spans, and all spans."""
    found = publish(spark, mentions(read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]), "pii-mentions")
    rows = found.select("doc_id", "text_key", "spans").join(discovered_spans(found), "text_key", "left")
    kinds = F.array(*map(F.lit, KINDS))
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    every = F.array_sort(F.concat("spans", F.coalesce("discovered", F.array().cast(_SPANS))))
    return rows.select("doc_id", *map(count, range(len(KINDS))), F.sha2(line(F.col("spans")), 256).alias("base_sha256"), line(every).alias("spans"))
