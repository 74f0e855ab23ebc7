"""Day-by-day jobs against the same rules written out row by row; all listings and checks are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from imoflow.functions.keys import fingerprint
from imoflow.plans import daily
from imoflow.session import new_run_folder
from imoflow.sources.schemas import LISTING_BATCHES, OBSERVATIONS
from imoflow.sources.store import Store

START = dt.date(2024, 1, 1)
FEEDS = "feed_id int, feed_rank int, platform string, origin string, start_url string, transaction_type string, property_type string"
RANK = {1: 1, 2: 0}


def at(day, hour=0):
    return dt.datetime.combine(START + dt.timedelta(days=day), dt.time(hour))


@pytest.fixture(scope="module")
def inputs(spark):
    rnd = random.Random(11)
    batches, observations = [], []
    for i in range(90):
        seen = rnd.randint(0, 6)
        row = dict(record_id=i, feed_id=rnd.choice([1, 2]), platform="OLX", url=rnd.choice([None, *"abcdefghijklmnop"]), county="Cluj", city=f"City {rnd.randint(0, 24)}", area=50,
                   floor="1", rooms="2", price=rnd.choice([0, *range(100, 120)]), transaction_type="vanzare", property_type="Casa", seen_on=START + dt.timedelta(days=seen),
                   image_urls=rnd.choice(["", "x;y"]), landed_at=at(seen + rnd.choice([0, 0, 0, 3]), rnd.randint(0, 23)))
        batches.append(tuple(row.get(f.name) for f in LISTING_BATCHES.fields))
    for i in range(160):
        day = rnd.randint(0, 8)
        observations.append((i, rnd.choice("abcdefghijklmnopq"), START + dt.timedelta(days=day), rnd.choice([None, 0, 0, *range(100, 106)]), None, at(day + rnd.choice([0, 0, 0, 2]), rnd.randint(0, 23))))
    batches, observations = batches + batches[:5], observations + observations[:5]
    feeds = spark.createDataFrame([(1, 1, "OLX", "o", "s", None, None), (2, 0, "Storia", "o", "s", None, None)], FEEDS)
    given = spark.createDataFrame(batches, LISTING_BATCHES), feeds, spark.createDataFrame(observations, OBSERVATIONS)
    names = dict(given[0].select("record_id", fingerprint()).collect())
    records = [dict(zip(LISTING_BATCHES.names, b), raw_id=names[b[0]]) for b in batches]
    return given, records, [dict(zip(OBSERVATIONS.names, o)) for o in observations]


def first_writers(records, known=()):
    """The record that each new fingerprint lands."""
    order = lambda r: (r["seen_on"], RANK[r["feed_id"]], r["url"] is None, r["url"] or "", r["record_id"])
    chosen = {}
    for r in sorted((r for r in records if r["price"] > 0 and r["raw_id"] not in known), key=order):
        chosen.setdefault(r["raw_id"], r)
    return chosen


def replayed(record, results):
    """History of one listing after some results, as (price, from, to) and whether it ended."""
    by_day = {}
    for r in sorted((r for r in results if r["url"] == record["url"]), key=lambda r: (r["checked_at"], r["obs_id"])):
        by_day[r["observed_on"]] = r["price"]
    versions = [[record["price"], record["seen_on"], None]]
    for day, price in sorted(by_day.items()):
        if day < record["seen_on"]:
            continue
        if price is None:
            versions[-1][2] = day
            return versions, True
        if price and price != versions[-1][0]:
            versions[-1][2] = day
            versions.append([price, day, None])
    return versions, False


def history_rows(listings, results):
    out = set()
    for raw_id, record in listings.items():
        versions, ended = replayed(record, results)
        for i, (price, start, end) in enumerate(versions, 1):
            status = "modificat" if i < len(versions) else "inactiv" if ended else "activ"
            out.add((raw_id, i, price, status, start, end))
    return out


def test_arrivals_day_by_day(spark, inputs):
    (batches, feeds, observations), records, results = inputs
    stored = {}
    for day in sorted({r["landed_at"].date() for r in records} | {r["checked_at"].date() for r in results}):
        for raw_id, r in first_writers([r for r in records if r["landed_at"].date() == day], stored).items():
            stored[raw_id] = dict(r, now=r["price"], status="activ", checked_on=None)
        latest = {}
        for r in sorted((r for r in results if r["checked_at"].date() == day), key=lambda r: (r["observed_on"], r["checked_at"], r["obs_id"])):
            latest[r["url"]] = r
        for s in stored.values():
            r = latest.get(s["url"])
            if r is None or s["status"] == "inactiv" or r["observed_on"] < max(s["seen_on"], s["checked_on"] or s["seen_on"]):
                continue
            s["checked_on"] = r["observed_on"]
            if r["price"] is None:
                s["status"] = "inactiv"
            elif r["price"]:
                s["now"] = r["price"]
    want = {(k, s["record_id"], s["price"], s["now"], s["status"], s["checked_on"]) for k, s in stored.items()}
    store = Store(spark, new_run_folder(spark, "t-arrivals"))
    assert daily.run_on_arrivals(store, batches, feeds, observations, stop_after=4) == 4
    assert len(store.versions()) == 4
    daily.run_on_arrivals(store, batches, feeds, observations)
    version = store.manifest()["version"]
    assert daily.run_on_arrivals(store, batches, feeds, observations) == 0 and store.manifest()["version"] == version
    listings = store.table("listings")
    got = {tuple(r) for r in listings.select("raw_id", "record_id", "landed_price", "price", daily.ls.status(), "checked_on").collect()}
    assert got == want
    # The other tables follow.
    assert {r["record_id"] for r in store.table("landing_rejects").collect()} == {r["record_id"] for r in records if not r["price"]}
    assert store.table("raw_listings").filter("processed").count() == len(want)
    assert store.table("listing_images").count() == sum(2 for s in stored.values() if s["image_urls"])
    names = store.table("dimension_names")
    assert names.count() == names.select("dimension", "id").distinct().count()
    assert listings.join(names.filter("dimension = 'localities'"), listings["locality_id"] == names["id"], "left_anti").count() == 0


def test_a_run_writes_only_what_changes(spark, inputs):
    (batches, feeds, observations), _, _ = inputs
    store = Store(spark, new_run_folder(spark, "t-changes"))
    daily.seed_listings(store, batches, feeds)
    n = store.table("listings").count()
    one = observations.filter("obs_id = 0").withColumn("url", F.lit("a"))
    daily.correct_late_results(store, one)
    written = store.forms("listings", store.segments("listings")[-1:])
    assert len(store.segments("listings")) == 2 and {r["url"] for r in written.select("url").collect()} == {"a"}
    assert store.table("listings").count() == n > written.count()


def test_a_fingerprint_is_kept_for_its_first_day_only(spark, inputs):
    (batches, feeds, _), records, _ = inputs
    store = Store(spark, new_run_folder(spark, "t-first"))
    first = {k: r["seen_on"] for k, r in first_writers(records).items()}
    seen = daily.Deliveries(store, "raw_listings", batches, feeds, "seen_on")
    assert {d: n for d, n in seen.good.sizes.items() if n} == {str(d): list(first.values()).count(d) for d in set(first.values())}
    daily.land_day_by_day(store, batches, feeds, stop_after=3)
    left = daily.Deliveries(store, "raw_listings", batches, feeds, "seen_on")
    assert left.good.days == [d for d in seen.good.days if d > store.meta["done_through"]]


def test_a_record_without_a_day_hides_no_other(spark, inputs):
    (batches, feeds, _), records, _ = inputs
    undated = batches.withColumn("record_id", F.col("record_id") + 1000).withColumn("seen_on", F.lit(None).cast("date"))
    store = Store(spark, new_run_folder(spark, "t-undated"))
    seen = daily.Deliveries(store, "raw_listings", batches.unionByName(undated), feeds, "seen_on", "struct(record.landing)")
    new, _ = seen.new(None, "2024-02-01")
    assert new.select("record.*").columns == ["landing"]
    assert {(r[0], r[1]) for r in new.select("raw_id", "record.landing.record_id").collect()} == {(k, r["record_id"]) for k, r in first_writers(records).items()}


def test_folding_keeps_the_newest_form(spark):
    store = Store(spark, new_run_folder(spark, "t-forms"))
    for n in range(3):
        store.commit(appends={"log": spark.range(1)}, updates={"items": ("id", spark.range(2).selectExpr("id", f"{n} as n"))})
    store._fold({"items": store.segments("items")[:2]})  # a newer form stays outside
    assert {tuple(r) for r in store.table("items").collect()} == {(0, 2), (1, 2)}
    assert store.forms("items").columns == ["id", "n", "_commit"] and "_commit" not in spark.read.parquet(f"{store.root}/{store.segments('items')[0]}").columns
    for _ in range(14):
        store.commit(appends={"log": spark.range(1)})
    assert store.tidy(unread=["log"]) == [] and store.tidy() == ["log"]
