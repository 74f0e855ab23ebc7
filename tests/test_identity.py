"""Flats, portal prices and the reject register against plain Python; all ads are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from imoflow.operators import identity, rejects
from imoflow.plans import jobs


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def groups(links):
    """Smallest member of each node's group, by union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


def test_flats_equal_union_find(spark):
    rnd = random.Random(2)
    # A chain through 40 urls, one url that a third of the records share, loose pairs, and ads without a url.
    rows = [(f"c{i:02}", f"chain{i + j}", day(50 - i)) for i in range(40) for j in (0, 1)]
    rows += [(f"h{i:03}", "hot", day(i % 9)) for i in range(100)]
    rows += [(f"r{rnd.randint(0, 60):02}", rnd.choice([None, *map(str, range(50))]), day(rnd.randint(0, 30))) for _ in range(120)]
    rows += [("alone", None, day(3)), ("ALONE", "Chain1", day(4)), *rows[:20]]
    got = {r["raw_id"]: tuple(r[1:]) for r in identity.flats(spark.createDataFrame(rows, "raw_id string, url string, seen_on date").repartition(6)).collect()}
    by_url = defaultdict(list)
    for raw_id, url, _ in rows:
        by_url[url if url is not None else ("none", raw_id)].append(raw_id)
    root = groups([(ids[0], i) for ids in by_url.values() for i in ids])
    urls, first = defaultdict(set), {}
    for raw_id, url, seen in rows:
        urls[root[raw_id]] |= {url} - {None}
        first[root[raw_id]] = min(seen, first.get(root[raw_id], seen))
    assert got == {i: (f, len(urls[f]), first[f]) for i, f in root.items()}


def test_portal_price_gap(spark):
    at = lambda n, h=0: dt.datetime(2024, 1, n, h)
    records = [
        ("a", "OLX", "vanzare", 100, day(1), at(2)), ("b", "OLX", "vanzare", 90, day(3), at(4)), ("b", "OLX", "vanzare", 95, day(3), at(4)),
        ("a", "Storia", "vanzare", 120, day(2), at(3)), ("a", "imobiliare.ro", "vanzare", 120, day(0), at(1)), ("a", "Storia", None, 5, day(9), at(9)),
        ("a", "OLX", "inchiriere", 7, day(1), at(1)), ("c", "OLX", "vanzare", 50, day(1), at(1)), ("c", "Storia", "vanzare", 50, day(1), at(1)),
    ]
    records = spark.createDataFrame(records * 2, "raw_id string, platform string, transaction_type string, price long, seen_on date, landed_at timestamp")
    flat_ids = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "raw_id string, flat_id string")
    got = [tuple(r) for r in identity.portal_price_gap(records, flat_ids).collect()]
    assert got == [("a", "vanzare", "OLX", 90, day(3), "Storia", 120, day(2), 100 * 30 / 90)]


def test_recovery_of_rejects(spark):
    found = [("p", 1, "u", "fetch", day(5)), ("p", 2, "u", "fetch", day(9)), ("q", 1, None, "area", day(1)), ("q", 2, "v", "area", day(1)), ("q", 3, "u", "area", day(3))]
    found = spark.createDataFrame(found, "source string, source_id long, url string, reason string, rejected_on date")
    valid = spark.createDataFrame([("u", day(3)), ("u", day(7)), ("u", day(6)), ("u", day(3)), (None, day(2)), ("V", day(2))], "url string, seen_on date")
    got = {(r["source"], r["source_id"]): r["recovered_on"] for r in rejects.with_recovery(found, valid).collect()}
    assert got == {("p", 1): day(6), ("p", 2): None, ("q", 1): None, ("q", 2): None, ("q", 3): day(3)}


def test_register_and_accepted_rows_are_all_rows(spark, small):
    from imoflow.plans import jobs
    from imoflow.sources.tables import read_table

    register = jobs.reject_register(spark, small)
    rejected = {s: {r["source_id"] for r in register.filter(F.col("source") == s).collect()} for s in ("page_snapshots", "listing_fields", "listing_batches")}
    accepted = {r["record_id"] for r in jobs._records(spark, small).join(jobs._t(spark, small, "feeds").select("feed_id"), "feed_id").collect()} - rejected["listing_batches"]
    delivered = {r["record_id"] for r in read_table(spark, small, "listing_batches").select("record_id").collect()}
    assert accepted | rejected["listing_batches"] == delivered and all(rejected.values())
    fields = read_table(spark, small, "listing_fields")
    assert rejected["listing_fields"] == {r["field_id"] for r in jobs.quarantine_failures(spark, small).collect()} and len(rejected["listing_fields"]) < fields.count()
    assert register.count() == register.select("source", "source_id").distinct().count()


def test_packed_fingerprints_give_the_same_flats(spark):
    rows = [(f"{i:02x}" * 32, url, day(i)) for i, url in [(9, "a"), (171, "a"), (171, "b"), (240, "b"), (16, None)]]
    records = spark.createDataFrame(rows, "raw_id string, url string, seen_on date")
    assert sorted(jobs.flats_of(records).collect()) == sorted(identity.flats(records.select("*")).collect())


def test_flats_without_their_summary(spark):
    """Made-up fingerprints: the same flats, whether or not their urls and first days are asked for."""
    rows = [("c", "u1", None), ("b", "u1", None), ("b", "u2", None), ("a", "u2", None), ("e", None, None), ("d", None, None), ("d", "u3", None)]
    records = spark.createDataFrame(rows, "raw_id string, url string, seen_on date")
    got = {tuple(r) for r in identity.flats(records, summary=False).collect()}
    assert got == {tuple(r) for r in identity.flats(records).select("raw_id", "flat_id").collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e")}
