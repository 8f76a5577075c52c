"""Extraction of contest results pages.

A results page nests rounds, heats and athlete blocks::

    a[data-gtm-event]                     round ids, names and numbers (JSON text)
    .post-event-watch-heat-grid__round[data-round-id]
      .post-event-watch-heat-grid__heat[data-heat-number]
        .hot-heat-athlete[data-athlete-id]
          .hot-heat-athlete__name--full   full name
          .athlete-country-flag[title]    country
          .hot-heat-athlete__score        '13.60'
          .hot-heat-athlete__num-waves    '5 waves'
          .hot-heat-athlete__counted-waves '7.50 + 6.10'

The only Python that runs on executors is :class:`ResultsPageParser`, a
standard-library tokenizer with an ancestor stack, applied per partition
through ``mapInPandas`` (Arrow batches).  It returns raw texts; every
typed conversion, lookup and winner selection is Spark SQL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser ships with the tasks by value, so executors need only the
# standard library and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUND_CLASS = "post-event-watch-heat-grid__round"
HEAT_CLASS = "post-event-watch-heat-grid__heat"
ATHLETE_CLASS = "hot-heat-athlete"
FIELD_CLASSES = {
    "hot-heat-athlete__name--full": "surfer_name",
    "hot-heat-athlete__score": "score_text",
    "hot-heat-athlete__num-waves": "waves_text",
    "hot-heat-athlete__counted-waves": "counted_text",
}
FLAG_CLASS = "athlete-country-flag"
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
    "track", "wbr",
}

BLOCK = (
    "STRUCT<round_id: STRING, heat_number: STRING, surfer_id: STRING, surfer_name: STRING, "
    "surfer_country: STRING, score_text: STRING, waves_text: STRING, counted_text: STRING>"
)

PAGE_COLUMNS = ["event_id", "fetched_at", "event_name", "tour", "spot_name"]

PARSED_PAGE = (
    "event_id STRING, fetched_at TIMESTAMP, event_name STRING, tour STRING, spot_name STRING, "
    f"blocks ARRAY<{BLOCK}>, links ARRAY<STRING>"
)


class ResultsPageParser(HTMLParser):
    """Collects athlete blocks and round-lookup link attributes of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set[str], dict[str, str | None]]] = []
        self.blocks: list[dict[str, str | None]] = []
        self.links: list[str] = []
        self._athlete: dict[str, str | None] | None = None
        self._athlete_depth = -1
        self._field: str | None = None
        self._field_depth = -1

    def _nearest(self, cls: str, attr: str) -> tuple[bool, str | None]:
        for _tag, classes, attrs in reversed(self.stack):
            if cls in classes:
                return True, attrs.get(attr)
        return False, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        if tag == "a" and "data-gtm-event" in a:
            self.links.append(a["data-gtm-event"] or "")
        if ATHLETE_CLASS in classes and self._athlete is None:
            _, round_id = self._nearest(ROUND_CLASS, "data-round-id")
            in_heat, heat_number = self._nearest(HEAT_CLASS, "data-heat-number")
            self._athlete = {
                "round_id": round_id,
                "heat_number": heat_number if in_heat else None,
                "surfer_id": a.get("data-athlete-id"),
                "surfer_name": None, "surfer_country": None, "score_text": None,
                "waves_text": None, "counted_text": None,
            }
            self._athlete_depth = len(self.stack)
        elif self._athlete is not None:
            if FLAG_CLASS in classes and self._athlete["surfer_country"] is None:
                self._athlete["surfer_country"] = a.get("title")
            for cls, field in FIELD_CLASSES.items():
                if cls in classes and self._field is None:
                    self._field = field
                    self._field_depth = len(self.stack)
                    self._athlete[field] = ""
        if tag not in VOID_TAGS:
            self.stack.append((tag, classes, a))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not any(t == tag for t, _c, _a in self.stack):
            return
        while self.stack:
            t, _c, _a = self.stack.pop()
            depth = len(self.stack)
            if self._field is not None and depth == self._field_depth:
                self._field = None
            if self._athlete is not None and depth == self._athlete_depth:
                if self._athlete.get("heat_number") is not None:
                    self.blocks.append(self._athlete)
                self._athlete = None
            if t == tag:
                break

    def handle_data(self, data):
        if self._athlete is not None and self._field is not None:
            self._athlete[self._field] = (self._athlete[self._field] or "") + data

    def finish(self) -> None:
        self.close()
        if self._athlete is not None and self._athlete.get("heat_number") is not None:
            self.blocks.append(self._athlete)
        self._athlete = None


def _parse(html: str) -> ResultsPageParser:
    p = ResultsPageParser()
    p.feed(html or "")
    p.finish()
    return p


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pages = [_parse(html) for html in pdf.pop("html")]
        yield pdf.assign(blocks=[p.blocks for p in pages], links=[p.links for p in pages])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with its athlete blocks and round links, each in page order."""
    return pages.select(*PAGE_COLUMNS, "html").mapInPandas(_parse_batches, PARSED_PAGE)


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One row per fetched page; rows equal in event and fetch time are copies."""
    return parsed.dropDuplicates(["event_id", "fetched_at"])


def athlete_blocks(parsed: DataFrame) -> DataFrame:
    """Raw texts of every athlete block with its page's columns."""
    return parsed.select(*PAGE_COLUMNS, F.posexplode("blocks").alias("position", "b")).select(
        *PAGE_COLUMNS, "position", "b.*"
    )


def round_links(parsed: DataFrame) -> DataFrame:
    """Round-lookup attributes of every page."""
    return parsed.select("event_id", "fetched_at", F.posexplode("links").alias("link_position", "gtm"))


def stripped(text: F.Column) -> F.Column:
    """Text without white space at its ends, line breaks and no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_scores(blocks: DataFrame) -> DataFrame:
    """Typed scores: heat score, wave count and the two counted waves.

    The score is the trimmed text as a number (NULL otherwise); the wave
    count is the first run of digits; the counted waves are the two parts
    of 'a + b', both NULL when there are fewer than two parts.
    """
    parts = F.split(F.coalesce(F.col("counted_text"), F.lit("")), "[+]")
    two = F.size(parts) >= 2
    digits = F.regexp_extract(F.coalesce(F.col("waves_text"), F.lit("")), r"(\d+)", 1)
    return blocks.select(
        "*",
        stripped(F.col("surfer_name")).alias("_name"),
        stripped(F.col("score_text")).try_cast("double").alias("heat_score"),
        F.nullif(digits, F.lit("")).try_cast("int").alias("waves_count"),
        F.when(two, stripped(F.get(parts, 0)).try_cast("double")).alias("best_wave_1"),
        F.when(two, stripped(F.get(parts, 1)).try_cast("double")).alias("best_wave_2"),
        stripped(F.col("heat_number")).try_cast("int").alias("heat_number_int"),
    ).where(F.col("_name").isNotNull() & (F.length("_name") > 0))


def round_entries(links: DataFrame) -> DataFrame:
    """One row per (page, link, index) of complete round-id/name/number lists."""
    j = F.from_json(
        F.col("gtm"), "round_ids STRING, round_names STRING, round_numbers STRING"
    )
    parsed = links.select("event_id", "fetched_at", "link_position", j.alias("j")).where(
        F.col("j.round_ids").isNotNull()
        & F.col("j.round_names").isNotNull()
        & F.col("j.round_numbers").isNotNull()
    )
    zipped = parsed.select(
        "event_id", "fetched_at", "link_position",
        F.posexplode(
            F.arrays_zip(
                F.split("j.round_ids", ",").alias("id"),
                F.split("j.round_names", ",").alias("name"),
                F.split("j.round_numbers", ",").alias("number"),
            )
        ).alias("idx", "r"),
    )
    return zipped.select(
        "event_id", "fetched_at", "link_position", "idx",
        stripped(F.col("r.id")).alias("round_id"),
        F.col("r.name").alias("round_name"),
        stripped(F.col("r.number")).try_cast("int").alias("round_number"),
    ).where(F.col("round_id").isNotNull())
