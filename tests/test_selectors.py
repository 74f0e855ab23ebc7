"""Selectors as data, on pages made up for the test."""

import datetime as dt

from imoflow.sources import selectors as sel

PAGES = [
    (1, "OLX", '<p class="x price big">10 <b>€</b></p><P CLASS="price">20</P><a data-id="7" href="/a">A</a><a data-id="7">B</a>', dt.datetime(2024, 1, 5)),
    (2, "OLX", '<div class="price">no p</div><p class="Price">other case</p><p class="price', dt.datetime(2024, 1, 9)),
    (3, "OLX", '<p class="price">', dt.datetime(2024, 2, 1)),
    (4, "Storia", '<p class="price">5</p><img src="https://cdn/x-main.jpg">', dt.datetime(2024, 2, 1)),
    (5, "OLX", None, dt.datetime(2024, 3, 1)),
    (6, None, '<p class="price">1</p>', dt.datetime(2024, 3, 1)),
]
RULES = [
    ("OLX", "price", "p", "class", "price", False, None),
    ("OLX", "link", "A", "data-ID", "7", False, "href"),
    ("OLX", "any", None, "class", "price", False, None),
    ("Storia", "image", "img", "src", r"-main\.jpg$", True, "src"),
]


def test_fields_and_coverage(spark):
    pages = spark.createDataFrame(PAGES, "snapshot_id long, platform string, html string, fetched_at timestamp")
    rules = sel.selector_table(spark, RULES)
    got = sorted(tuple(r) for r in sel.select_fields(pages, rules).filter("field != 'any'").fillna("-", "value").collect())
    assert got == [
        (1, "OLX", "link", 0, "/a"), (1, "OLX", "link", 1, "-"), (1, "OLX", "price", 0, "10 €"), (1, "OLX", "price", 1, "20"),
        (3, "OLX", "price", 0, ""), (4, "Storia", "image", 0, "https://cdn/x-main.jpg"),
    ]
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    got = {tuple(r) for r in sel.coverage(pages, rules).collect()}
    assert got == {
        ("OLX", "price", jan, 2, 1), ("OLX", "price", feb, 1, 1), ("OLX", "link", jan, 2, 1), ("OLX", "link", feb, 1, 0),
        ("OLX", "any", jan, 2, 2), ("OLX", "any", feb, 1, 1), ("Storia", "image", feb, 1, 1),
    }
