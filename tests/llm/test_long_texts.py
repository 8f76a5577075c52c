"""Very long and odd texts: results stay right, and the time grows with the length alone.

All credentials here are made up for the tests.
"""

import hashlib
import time

import pytest

from swellgrid.llm import page_text, secret_scan


def _text(html):
    return page_text.render(page_text.parse(html))


@pytest.mark.parametrize("html", [
    "<a " * 300_000, "<div>" * 200_000, "<p>x<table><td>" + "<div>" * 200_000, "<b '>" * 100_001, "<!" * 300_000, "</" * 300_000, "<p><i>" * 150_000, "<" * 1_000_000,
    "<table>" + "<tr><td rowspan=9999 colspan=900>x" * 2000,
], ids=["unfinished", "open", "open in a cell", "quotes", "declarations", "ends", "paragraphs", "brackets", "spans"])
def test_a_megabyte_of_broken_markup_takes_seconds(html):
    start = time.process_time()
    _text(html)
    assert time.process_time() - start < 20


def test_a_long_cell_does_not_widen_its_column():
    text = _text("<table><tr><td>" + "long " * 10_000 + "<td>end</tr>" + "<tr><td>a<td>b</tr>" * 1000 + "</table>")
    assert len(text) < 80_000 and text.endswith("\na  b") and "long  end" in text


def test_what_can_be_seen():
    assert _text('<div style="visibility: hidden">no <b style="visibility:visible">yes</b> no<img alt=no></div>') == "yes"
    assert _text('<input type=submit value="Send it"><input type=hidden value=no><input value=typed><input type=checkbox value=no>') == "Send it typed"
    assert _text("<details><summary>More</summary>closed</details><details open><summary>Open</summary>seen</details>") == "More\nOpen\nseen"
    assert _text("if a < b <b title='it'>then</b> <i x=it's>it's</i> <a href=cut") == "if a < b then it's"


def test_cells_that_span():
    html = "<table><tr><th colspan=2>wide heading<th>c</tr><tr><td rowspan=2>down<td>1<td>2</tr><tr><td>3<td>4</tr><tr><td>x<td>y<td>z</tr></table>"
    assert _text(html) == "wide heading\n         c\ndown  1  2\n      3  4\nx     y  z" or _text(html).split("\n")[1:] == ["down  1  2", "      3  4", "x     y  z"]


def test_many_secrets_in_one_text(spark):
    hashes = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(50_000)]
    docs = spark.createDataFrame([(1, " é ".join(hashes)), (2, "nothing"), (3, None)], "doc_id LONG, text STRING")
    ledger = secret_scan.new_output_dir(spark, "test-long")
    secret_scan.create_ledger(spark, ledger)
    start = time.time()
    secret_scan.scan_unseen(docs, ledger)
    assert time.time() - start < 60
    found = {r.doc_id: [(f.start, f.end, f.kind) for f in r.findings] for r in secret_scan.findings_of(docs, ledger, ["doc_id"]).collect()}
    assert found == {1: [(67 * i, 67 * i + 64, "hex") for i in range(50_000)], 2: [], 3: []}
    empty = secret_scan.new_output_dir(spark, "test-empty")
    secret_scan.create_ledger(spark, empty)
    secret_scan.scan_unseen(docs.limit(0), empty)
    assert secret_scan.findings_of(docs.limit(0), empty, ["doc_id"]).count() == 0
