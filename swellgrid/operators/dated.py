"""Tables stored by date, in one folder a date.

A merge reads and rewrites only the dates that its batch touches, so a daily
load costs the same however much history the table holds.  Every row has an
``id`` that no other row of the table ever gets: a row keeps its own when it
is replaced, and new rows take the next free ones.  One writer at a time may
change a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..plans.publish import publish
from ..sources.tables import STORED_DATE

#: New rows that one task numbers.
ROWS_A_BUCKET = 1_000_000


def with_next_ids(rows: DataFrame, keys: Sequence[str], last: int, rows_a_bucket: int = ROWS_A_BUCKET) -> DataFrame:
    """Fill ``id`` with the numbers after ``last``, without gaps.

    Rows are dealt into buckets by their key and numbered there; a bucket
    starts where the ones before it end, so no task sees all rows.
    """
    buckets = rows.count() // rows_a_bucket + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    return dealt.withColumn("_place", place).join(starts, "_bucket").withColumn("id", F.lit(last) + F.col("_start") + F.col("_place")).select(*rows.columns)


@dataclass(frozen=True)
class DatedTable:
    """A table below ``path`` with unique ``keys``, one of which, ``day``, tells a row's date (times by their UTC date)."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    day: str

    @classmethod
    def create(cls, rows: DataFrame, path: str, keys: Sequence[str], day: str) -> DatedTable:
        """Store rows at a new path; rows that bring an ``id`` keep it."""
        table = cls(rows.sparkSession, path, rows.schema, tuple(keys), day)
        last = rows.agg(F.max("id")).first()[0] if "id" in rows.columns else None
        table._write(table._dated(rows), "errorifexists")
        table._reserve(last or 0)
        return table

    @classmethod
    def open_or_create(cls, rows: DataFrame, path: str, keys: Sequence[str], day: str) -> DatedTable:
        """The table at a path; where there is none yet, it is created with these rows."""
        spark = rows.sparkSession
        try:
            spark.read.schema("last LONG").parquet(f"{path}-ids")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls.create(rows, path, keys, day)
        return cls(spark, path, rows.schema, tuple(keys), day)

    def read(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """All rows, or those of some dates; other dates' files are not opened."""
        rows = self.spark.read.schema(StructType([*self.schema.fields, StructField(STORED_DATE, DateType())])).parquet(self.path)
        return (rows if dates is None else rows.where(F.col(STORED_DATE).isin(*dates))).select(*self.schema.names)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(STORED_DATE, F.to_date(self.day))

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write rows into their dates' folders; large dates are split and small ones share a task."""
        writer = rows.select(*self.schema.names, STORED_DATE).hint("rebalance", STORED_DATE).write.mode(mode)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(STORED_DATE).parquet(self.path)

    def _reserve(self, last: int) -> None:
        """Note the last id given away, before any row has it: a failed run leaves a gap, never a repeated id."""
        self.spark.createDataFrame([(last,)], "last LONG").coalesce(1).write.mode("append").parquet(f"{self.path}-ids")

    def _last_id(self) -> int:
        return self.spark.read.schema("last LONG").parquet(f"{self.path}-ids").agg(F.max("last")).first()[0]

    def _touched(self, rows: DataFrame) -> list[dt.date]:
        """Dates of a batch; their number is bounded by the calendar, not by the rows."""
        return sorted(r[0] for r in rows.select(F.to_date(self.day)).distinct().collect())

    def merge(self, winners: DataFrame) -> DataFrame:
        """Insert or replace rows by key, and report the change of every touched date.

        ``winners`` has one row a key, with all columns but ``id``; keys are not
        null.  The report has ``observation_date``, ``rows_before``,
        ``inserted``, ``changed`` (in any column but ``id`` and
        ``ingested_at``) and ``confirmed``.  Old rows that share a winner's key
        become one, with the smallest id.  Dates on which no stored row would
        differ are not written.  The merged rows are written apart before they
        take the place of the old ones.
        """
        keys, names = list(self.keys), [c for c in self.schema.names if c != "id"]
        facts = [c for c in names if c != "ingested_at"]
        old = self.read(self._touched(winners)).select(*keys, F.struct("*").alias("old"))
        new = winners.select(*keys, F.struct(*names).alias("new"))
        both = old.join(new, keys, "full").withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy("old.id")))
        of = lambda side, columns: F.struct(*(F.col(side)[c] for c in columns))
        change = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted").when(F.col("_nth") > 1, "repeated")
                  .when(of("old", facts).eqNullSafe(of("new", facts)), "confirmed").otherwise("changed"))
        same = F.col("new").isNull() | (F.col("old").isNotNull() & (F.col("_nth") == 1) & of("old", names).eqNullSafe(of("new", names)))
        merged = both.select(
            F.col("old.id").alias("id"), *(F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col("old")[c]).alias(c) for c in names),
            change.alias("_change"), same.alias("_same"))
        merged = publish(self.spark, self._dated(merged), "merged-dates")

        count = lambda *kinds: F.count_if(F.col("_change").isin(*kinds))
        report = publish(self.spark, merged.groupBy(F.col(STORED_DATE).alias("observation_date")).agg(
            count("kept", "changed", "confirmed", "repeated").alias("rows_before"), count("inserted").alias("inserted"),
            count("changed").alias("changed"), count("confirmed").alias("confirmed"), F.count_if(~F.col("_same")).alias("_differ")), "merged-dates-report")
        differ = [r[0] for r in report.where("_differ > 0").select("observation_date").collect()]
        if differ:
            rows = merged.where(F.col(STORED_DATE).isin(*differ) & (F.col("_change") != "repeated"))
            new_rows, last = rows.where("_change = 'inserted'"), self._last_id()
            self._reserve(last + new_rows.count())
            self._write(rows.where("_change <> 'inserted'").unionByName(with_next_ids(new_rows, keys, last)), "overwrite")
        return report.drop("_differ")

    def insert_absent(self, firsts: DataFrame) -> int:
        """Append the rows whose key the table lacks, and return their number; stored files stay as they are.

        ``firsts`` has one row a key.  Only the batch's dates are read, and a
        batch that brings nothing new writes nothing.
        """
        stored = self.read(self._touched(firsts)).select(*self.keys)
        new = publish(self.spark, firsts.join(stored, list(self.keys), "left_anti"), "absent-rows")
        if n := new.count():
            if "id" in self.schema.names:
                last = self._last_id()
                self._reserve(last + n)
                new = with_next_ids(new.withColumn("id", F.lit(None).cast("long")), self.keys, last)
            self._write(self._dated(new), "append")
        return n
