"""Secret scans over an incremental ledger of text blobs.

Every version of a text is addressed by its SHA-256 hash.  The ledger holds
the findings by blob and rule version, so a run scans only what no earlier
run has scanned with these rules, however many paths or versions share it.
Findings are then joined back to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_output_dir
from .batches import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its Java pattern and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: Kinds that every scan reports a count of.
COUNTED = ("assign", "access", "hex")
RULE_VERSION = "2"

_FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_LEDGER = f"blob string, rule_version string, findings {_FINDINGS}"


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Every match of a rule in a text: its length, that of the gap before it, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), judged.alias("judged"))
    found = F.transform(parts, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), (F.length(x["judged"]) >= rule.at_least).alias("counts")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<rank:int,nth:int,gap:int,size:int,counts:boolean>>"))


def with_findings(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every ``blob`` with its ``findings``: spans in code points, end exclusive, by start and then by rule.

    Matches and the gaps between them are as long as the text, so a running
    sum over their lengths gives the positions.  Only lengths are sorted, each
    text's for itself, so any number of matches takes time in proportion.
    """
    pieces = blobs.select("blob", F.explode_outer(F.concat(*(_matches(F.col("text"), rule, rank) for rank, rule in enumerate(rules)))).alias("m")).select("blob", "m.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", F.get(kinds, F.col("rank")).alias("kind"))
    return pieces.withColumn("end", end).groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("counts"), span))).cast(_FINDINGS).alias("findings"))


def create_ledger(spark: SparkSession, path: str) -> None:
    """Write an empty ledger at a new path."""
    spark.createDataFrame([], _LEDGER).write.mode("errorifexists").parquet(path)


def blob_of(text: str = "text") -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> None:
    """Scan the texts that the ledger lacks for this rule version, and append their findings.

    Each distinct text is scanned once.  Texts without findings are recorded
    too; a run that fails appends nothing and can be repeated.
    """
    spark = versions.sparkSession
    seen = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version).select("blob")
    blobs = versions.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    found = with_findings(blobs.join(seen, "blob", "left_anti"), rules)
    found.select("blob", F.lit(rule_version).alias("rule_version"), "findings").write.mode("append").parquet(ledger)


def findings_of(versions: DataFrame, ledger: str, keep: list[str], rule_version: str = RULE_VERSION) -> DataFrame:
    """The kept columns of every version with its ``findings``, by start and then by rule; empty if there are none."""
    known = versions.sparkSession.read.schema(_LEDGER).parquet(ledger).where(
        (F.col("rule_version") == rule_version) & (F.size("findings") > 0)).select("blob", "findings")
    rows = versions.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)), blob_of().alias("blob"))
    return rows.join(known, "blob", "left").select(
        *(F.col(f"_{i}").alias(c) for i, c in enumerate(keep)), F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base kinds' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = new_output_dir(spark, "secret-ledger")
    create_ledger(spark, ledger)
    scan_unseen(docs, ledger)
    found = F.col("findings")
    count = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return findings_of(docs, ledger, ["doc_id"]).select(
        "doc_id", *map(count, COUNTED),
        F.sha2(line(F.filter(found, lambda x: x["kind"].isin(*COUNTED))), 256).alias("base_sha256"), line(found).alias("spans"),
    )
