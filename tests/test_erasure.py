"""Erasing ads, on listings, pages and requests made up for the test."""

import datetime as dt

from imoflow.operators import erasure
from imoflow.plans import daily
from imoflow.session import new_run_folder
from imoflow.sources.schemas import INPUTS
from imoflow.sources.store import Store

FEEDS = "feed_id int, feed_rank int, platform string, origin string, start_url string, transaction_type string, property_type string"


def day(n):
    return dt.datetime(2024, 1, n)


def table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in INPUTS[name].fields) for r in rows], INPUTS[name])


def record(i, url, city, seen, price=100):
    return dict(record_id=i, feed_id=1, platform="OLX", url=url, county="Cluj", city=city, area=50, price=price, transaction_type="vanzare", property_type="Casa",
                seen_on=day(seen).date(), image_urls=f"{i}.jpg", landed_at=day(seen))


def read(store, name):
    return sorted(map(repr, store.table(name).collect()))


def test_daily_loop_keeps_erased_ads_out(spark):
    feeds = spark.createDataFrame([(1, 0, "OLX", "o", "s", None, None)], FEEDS)
    raw = {name: table(spark, name, []) for name in erasure.RAW_TABLES}
    raw["listing_batches"] = table(spark, "listing_batches", [record(1, "x/a", "Turda", 1), record(2, "x/b", "Dej", 1)])
    raw["observations"] = table(spark, "observations", [dict(obs_id=i, url="x/b", observed_on=day(n).date(), price=90 + n, checked_at=day(n)) for i, n in enumerate([2, 3])])
    store = Store(spark, new_run_folder(spark, "erasure-daily"))
    run = lambda stop_after=None: daily.run_daily_loop(store, raw["listing_batches"], feeds, raw["observations"], stop_after)
    run(stop_after=1)
    erasure.erase_ads(store, raw, feeds, table(spark, "removals", [dict(removal_id=1, kind="listing", url="x/a", requested_at=day(2))]))
    run()
    assert [(r.url, r.price) for r in store.table("listings").collect()] == [("x/b", 93)]
    assert [r.url for r in store.table("raw_listings").collect()] == ["x/b"]


def test_raw_rows_stay_where_they_are(spark, capsys):
    ads = erasure._kept_small(spark.createDataFrame([("https://a.example/1",)], "ad string"))
    rows = spark.createDataFrame([(1, "https://a.example/1?x"), (2, "https://a.example/2"), (3, None)], "record_id long, url string")
    kept = erasure.without_ads(rows, ads)
    assert {r["record_id"] for r in kept.collect()} == {2, 3}
    kept.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
