"""Stored HTML pages as a source: listing print sheets and saved-search result pages.

HTML is parsed on the executors with the standard library's ``html.parser`` inside
``mapInPandas``, one Arrow batch at a time; the rest of each job (filters, explode,
de-duplication, writes) is ordinary DataFrame work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import spread

_WS = re.compile(r"\s+")
TITLE_SUFFIX = " - Listing Sheet"
MISSING_DESCRIPTION = "Missing description"
LISTING_LINK_WORDS = ("Entered", "day on market", "days on market")
NEXT_LINK_TEXT = "NEXT »"


def _classes(attrs: list[tuple[str, str | None]]) -> set[str]:
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


class _Capture:
    __slots__ = ("tag", "depth", "parts", "kind", "place")

    def __init__(self, tag: str, kind: str, place: int = 0):
        self.tag, self.kind, self.place, self.depth, self.parts = tag, kind, place, 1, []


class _SheetParser(HTMLParser):
    """Collects the title, the description block and the field list items of a print sheet."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title: str | None = None
        self.description: str | None = None
        self.fields: list[str] = []
        self._open: list[_Capture] = []
        self._seen_title = False
        self._seen_desc = False

    def handle_starttag(self, tag, attrs):
        for cap in self._open:
            if cap.tag == tag:
                cap.depth += 1
        if tag == "title" and not self._seen_title:
            self._seen_title = True
            self._open.append(_Capture(tag, "title"))
        elif tag == "div" and not self._seen_desc and {"row-fluid", "printsmall"} <= _classes(attrs):
            self._seen_desc = True
            self._open.append(_Capture(tag, "desc"))
        elif tag == "li" and "row" in _classes(attrs):
            # The place is taken when the item opens, so nested items follow the one around them.
            self._open.append(_Capture(tag, "field", place=len(self.fields)))
            self.fields.append("")

    def handle_endtag(self, tag):
        keep = []
        for cap in self._open:
            if cap.tag == tag:
                cap.depth -= 1
                if cap.depth == 0:
                    self._finish(cap)
                    continue
            keep.append(cap)
        self._open = keep

    def handle_data(self, data):
        for cap in self._open:
            cap.parts.append(data)

    def _finish(self, cap: _Capture) -> None:
        text = "".join(cap.parts)
        if cap.kind == "title":
            self.title = text.replace(TITLE_SUFFIX, "").strip()
        elif cap.kind == "desc":
            self.description = text.strip()
        else:
            self.fields[cap.place] = _WS.sub(" ", text).strip()

    def close(self):
        super().close()
        for cap in self._open:
            self._finish(cap)
        self._open = []


class _IndexParser(HTMLParser):
    """Collects the href and text of every link of a search-result page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str | None, str]] = []
        self._href: str | None = None
        self._depth = 0
        self._parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            if self._depth == 0:
                self._href = dict(attrs).get("href")
                self._parts = []
            self._depth += 1

    def handle_endtag(self, tag):
        if tag == "a" and self._depth > 0:
            self._depth -= 1
            if self._depth == 0:
                self.links.append((self._href, "".join(self._parts)))

    def handle_data(self, data):
        if self._depth > 0:
            self._parts.append(data)


def parse_sheet(html: str | None) -> dict:
    """Title (None without a title element), description and fields of one print sheet."""
    p = _SheetParser()
    try:
        p.feed(html or "")
        p.close()
    except Exception:
        pass
    return {"title": p.title, "description": p.description, "fields": p.fields}


def parse_index(html: str | None) -> dict:
    """Listing links (document order) and whether a next-page link exists."""
    p = _IndexParser()
    try:
        p.feed(html or "")
        p.close()
    except Exception:
        pass
    links = [h for h, t in p.links if any(w in t for w in LISTING_LINK_WORDS)]
    has_next = any(t.strip() == NEXT_LINK_TEXT for _, t in p.links)
    return {"links": links, "n_links": len(links), "has_next": has_next}


SHEET_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

INDEX_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_links", T.IntegerType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("has_next", T.BooleanType()),
])


#: Pages whose parsed texts are held at once.
PAGES_AT_ONCE = 200


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for start in range(0, len(b), PAGES_AT_ONCE):
            yield b.iloc[start:start + PAGES_AT_ONCE]


def _sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _pieces(batches):
        parsed = [parse_sheet(h) for h in b["html"]]
        yield pd.DataFrame({
            "url": b["url"],
            "fetched_at": b["fetched_at"],
            "title": [p["title"] for p in parsed],
            "description": [p["description"] for p in parsed],
            "fields": [p["fields"] for p in parsed],
        })


def _indexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _pieces(batches):
        parsed = [parse_index(h) for h in b["html"]]
        yield pd.DataFrame({
            "url": b["url"],
            "fetched_at": b["fetched_at"],
            "n_links": [p["n_links"] for p in parsed],
            "links": [p["links"] for p in parsed],
            "has_next": [p["has_next"] for p in parsed],
        })


def parsed_sheets(pages: DataFrame) -> DataFrame:
    """One parsed row per distinct stored page: url, fetched_at, title, description, fields."""
    return spread(pages.select("url", "fetched_at", "html").distinct()).mapInPandas(_sheets, SHEET_SCHEMA)


def crawl_index_pages(index_pages: DataFrame) -> DataFrame:
    """Listing links, their count and the next-page flag of each distinct result page."""
    return spread(index_pages.select("url", "fetched_at", "html").distinct()).mapInPandas(_indexes, INDEX_SCHEMA)


def page_reject_reason(title) -> F.Column:
    """Why a page is rejected: no title, a blank page, or a title of at most 10 characters."""
    return (
        F.when(title.isNull(), "no title")
        .when(title == "about:blank", "about:blank")
        .when(F.char_length(title) <= 10, "short title")
    )


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Parsed pages rejected by the title check, with the reason."""
    reason = page_reject_reason(F.col("title"))
    return sheets.select("url", "fetched_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def sheet_records(sheets: DataFrame) -> DataFrame:
    """Raw listing records of the parsed pages that pass the title check."""
    sheets = sheets.filter(page_reject_reason(F.col("title")).isNull())
    return sheets.select(
        "url",
        F.col("fetched_at").alias("datetime"),
        "title",
        F.coalesce(F.col("description"), F.lit(MISSING_DESCRIPTION)).alias("description"),
        "fields",
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Stored pages rejected by the title check, with the reason."""
    return rejected_sheets(parsed_sheets(pages))


def extract_listing_pages(pages: DataFrame) -> DataFrame:
    """Raw listing records of the accepted pages: url, datetime, title, description, fields."""
    return sheet_records(parsed_sheets(pages))
