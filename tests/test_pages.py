"""HTML extraction and the raw-line round trip: pages -> batch file -> parsed records."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.sources import pages as PG
from tidemark.sources.batches import scan_batches, write_raw_batch
from tidemark.sources.tables import scan_csv

# A made-up print sheet with nested markup, an entity and a line break inside a field.
SHEET = """<html><head><title>Unit 7 12 Alder Street, Halifax, B3K 1A1 - Listing Sheet</title></head><body>
<div class="row-fluid printsmall">  Bright &amp; sunny
 corner unit.  </div>
<ul><li class="row"><span class="hdr">Status:</span>
  For Sale</li><li class="row"><span>Price</span> $349,900</li>
<li class="row"><span>MLS®</span>
 # 202012345</li><li class="nav">Help</li></ul></body></html>"""


def test_sheet_parsing():
    p = PG.parse_sheet(SHEET)
    assert p["title"] == "Unit 7 12 Alder Street, Halifax, B3K 1A1"
    assert p["description"] == "Bright & sunny\n corner unit."
    assert p["fields"] == ["Status: For Sale", "Price $349,900", "MLS® # 202012345"]
    assert PG.parse_sheet("<html><body>no title</body></html>")["title"] is None


def test_index_parsing():
    # Made-up result-page links.
    html = ('<a href="/p/1">Entered Aug 21</a><a href="/s/1">Save</a><a href="/p/2">1 day on market</a>'
            '<a href="/p/3">12 days on market</a><a href="/n"> NEXT &raquo; </a>')
    p = PG.parse_index(html)
    assert p["links"] == ["/p/1", "/p/2", "/p/3"] and p["n_links"] == 3 and p["has_next"] is True


def test_each_task_writes_its_own_batch_file(spark):
    # Made-up records.
    rows = [("2020-09-07 06:05:00", f"{i} Elm Street", f"http://x/{i}", "Sunny", ["Status: For Sale"]) for i in range(30)]
    records = spark.createDataFrame(rows, "datetime string, title string, url string, description string, fields array<string>")
    records = records.withColumn("datetime", F.to_timestamp("datetime"))
    # Without merging of small partitions, a few rows are dealt like a large run.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    folder = tempfile.mkdtemp(prefix="batches-")
    try:
        names = [path.rsplit("/", 1)[-1] for path in write_raw_batch(records, folder, "2020090701")]
    finally:
        spark.conf.unset(merging)
    assert names[:2] == ["listings_2020090701.csv", "listings_202009070100001.csv"]
    assert scan_batches(spark, folder).count() == 30


# Postal code exports made up for the tests, with the list's original headers.
POSTAL_HEADER = "Postal Code,Place Name,FSA-Province,Latitude,Longitude\n"


def _csv(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_csv_exports_are_matched_by_name(spark):
    folder = _csv(
        a=POSTAL_HEADER + 'B3K4T8,"Halifax, North",12,44.66,-63.6\n',
        b='Longitude,"Place Name",Postal Code,Latitude,FSA-Province\n-63.5," a ""b"" \\ c\r\nd ",B2Y1A1,,12\n',
    )
    rows = sorted(scan_csv(spark, folder, "postal_codes").collect())
    assert [tuple(r) for r in rows] == [
        ("B2Y1A1", ' a "b" \\ c\r\nd ', 12, None, -63.5),
        ("B3K4T8", "Halifax, North", 12, 44.66, -63.6),
    ]


def test_csv_exports_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError, match="longitude"):
        scan_csv(spark, _csv(a=POSTAL_HEADER, b="Postal Code,Place Name,FSA-Province,Latitude\n"), "postal_codes")
    with pytest.raises(Exception, match="latitude can't hold the value oops"):
        scan_csv(spark, _csv(a=POSTAL_HEADER + "B2Y1A1,Dartmouth,12,oops,-63.5\n"), "postal_codes").collect()


def test_nested_rows_keep_document_order():
    page = '<title>T</title><ul><li class="row">Outer <ul><li class="row">Inner</li></ul> end</li><li class="row">Next</li><li class="row">Open'
    assert PG.parse_sheet(page)["fields"] == ["Outer Inner end", "Inner", "Next", "Open"]


def test_parsed_pages_are_passed_on_in_small_pieces():
    pages = pd.DataFrame({"url": [str(i) for i in range(1001)], "fetched_at": pd.Timestamp("2020-09-01"), "html": "<title>1 Made-up Road</title>"})
    pieces = list(PG._sheets(iter([pages])))
    assert max(map(len, pieces)) <= 200
    assert pd.concat(pieces)["url"].tolist() == pages["url"].tolist()
