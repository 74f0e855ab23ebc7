"""Portal selectors as data: which elements of a page hold which field.

A selector is a row (platform, field, tag, attribute, value, pattern, take). An element matches if it has the tag (NULL: any) and
its attribute has the value: one of its names for ``class``, the whole text otherwise, or text in which the regular expression
``value`` is found where ``pattern`` is true. ``take`` names the attribute to read; NULL reads the element's text. Tag
and attribute names ignore case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.session import importable_in_workers
from imoflow.sources.html import IMOBILIARE, OLX, STORIA, Node, parse, text_spaced

SCHEMA = "platform string, field string, tag string, attribute string, value string, pattern boolean, take string"

# The portals' markup as last seen; pass a table of your own when a portal changes it.
DEFAULT = [
    (OLX, "links", "a", "class", "css-1tqlkj0", False, "href"),
    (OLX, "city", "p", "class", "css-1g5nan", False, None),
    (OLX, "county", "p", "class", "css-3cz5o2", False, None),
    (OLX, "crumbs", "a", "class", "css-tyi2d1", False, None),
    (OLX, "attributes", "p", "class", "css-odhutu", False, None),
    (OLX, "rooms", "p", "class", "css-13x8d99", False, None),
    (OLX, "price", "h3", "class", "css-j7prh4", False, None),
    (OLX, "images", "img", "data-testid", "swiper-image-lazy", False, "src"),
    (OLX, "gone", "p", "data-cy", "500-page", False, None),
    (OLX, "current_price", None, "data-testid", "ad-price-container", False, None),
    (IMOBILIARE, "links", "a", "data-cy", "listing-information-link", False, "href"),
    (IMOBILIARE, "crumbs", "nav", "data-cy", "breadcrumbs", False, None),
    (IMOBILIARE, "values", "span", "class", "font-semibold", False, None),
    (IMOBILIARE, "amenities", "span", "class", "text-md", False, None),
    (IMOBILIARE, "images", "img", "src", r"roamcdn\.net.*gallery-main", True, "src"),
    (IMOBILIARE, "price", None, "aria-label", "price", False, None),
    (STORIA, "links", "a", "data-cy", "listing-item-link", False, "href"),
    (STORIA, "address", "a", "data-sentry-source-file", "MapLink.tsx", False, None),
    (STORIA, "areas", "div", "class", r"e178zspo0|css-1okys8k", True, None),
    (STORIA, "details", "div", "data-sentry-element", "ItemGridContainer", False, None),
    (STORIA, "description", "div", "data-cy", "ad_description", False, None),
    (STORIA, "images", "img", "class", "el1rdii3", True, "src"),
    (STORIA, "price", "strong", "data-cy", "adPageHeaderPrice", False, None),
    (STORIA, "gone", None, "data-cy", "redirectedFromInactiveAd", False, None),
]

# Fields without which a listing can't be read, and the elements that hold them.
WATCHED = [
    (OLX, "price", "h3", "class", "css-j7prh4", False, None),
    (OLX, "city", "p", "class", "css-1g5nan", False, None),
    (OLX, "crumbs", "ol", "class", "css-xv75xi", False, None),
    (IMOBILIARE, "price", "div", "aria-label", "price", False, None),
    (IMOBILIARE, "crumbs", "nav", "data-cy", "breadcrumbs", False, None),
    (STORIA, "price", "strong", "data-cy", "adPageHeaderPrice", False, None),
    (STORIA, "address", "a", "data-sentry-source-file", "MapLink.tsx", False, None),
    (STORIA, "description", "div", "data-cy", "ad_description", False, None),
]


def selector_table(spark: SparkSession, rows: list[tuple] = DEFAULT) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)


class SelectorIndex:
    """Selectors by platform and attribute, so that one walk over a page serves them all."""

    def __init__(self, selectors: list[tuple]):
        self.exact, self.patterns = defaultdict(list), defaultdict(list)
        for platform, field, tag, attribute, value, pattern, take in selectors:
            tag, attribute = tag and tag.lower(), attribute.lower()
            if pattern:
                self.patterns[platform, attribute].append((re.compile(value), tag, field, take))
            else:
                self.exact[platform, attribute, value].append((tag, field, take))

    def matches(self, platform: str, node: Node) -> Iterator[tuple[str, str | None]]:
        """Field, and attribute to take, of every selector that an element matches."""
        for name, text in node.attrs.items():
            for value in set(text.split()) if name == "class" else (text,):
                yield from ((field, take) for tag, field, take in self.exact.get((platform, name, value), ()) if tag in (None, node.tag))
            yield from ((field, take) for found, tag, field, take in self.patterns.get((platform, name), ()) if tag in (None, node.tag) and found.search(text))

    def read(self, platform: str, html: str) -> Iterator[tuple[str, int, str | None]]:
        """(field, position, value) of every match in page order; an attribute that is to be taken but absent gives NULL."""
        places = defaultdict(int)
        for node in parse(html).descendants():
            for field, take in self.matches(platform, node):
                yield field, places[field], text_spaced(node) if take is None else node.get(take.lower())
                places[field] += 1


def select_fields(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """What the selectors find on each page (snapshot_id, platform, html): field, position from 0, and value.

    A selector is one line of configuration, so the table is read whole and sent along with the task.
    """
    importable_in_workers(pages.sparkSession)
    index = SelectorIndex([tuple(r) for r in selectors.select("platform", "field", "tag", "attribute", "value", "pattern", "take").collect()])
    types = {"snapshot_id": pa.int64(), "platform": pa.string(), "field": pa.string(), "position": pa.int32(), "value": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s, p, *found) for s, p, h in zip(*(c.to_pylist() for c in batch.columns)) for found in index.read(p, h)]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    known = pages.filter("html is not null and platform is not null").select("snapshot_id", "platform", "html")
    return known.mapInArrow(read, "snapshot_id bigint, platform string, field string, position int, value string")


def coverage(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """For each selector and month: pages of its platform, and those on which it finds something.

    ``pages``: snapshot_id, platform, html and fetched_at. A fall in matches tells that a portal changed its markup.
    """
    pages = pages.filter("html is not null").withColumn("month", F.trunc("fetched_at", "month"))
    found = select_fields(pages, selectors).select("snapshot_id", "field").distinct().join(pages.select("snapshot_id", "platform", "month"), "snapshot_id")
    matched = found.groupBy("platform", "field", "month").agg(F.count("*").alias("n_matched"))
    totals = pages.groupBy("platform", "month").agg(F.count("*").alias("n_pages"))
    every = selectors.select("platform", "field").distinct().join(totals, "platform")
    return every.join(matched, ["platform", "field", "month"], "left").select("platform", "field", "month", "n_pages", F.coalesce("n_matched", F.lit(0)).alias("n_matched"))
