"""Landing, normalization and the committed store."""

import datetime as dt

from pyspark.sql import functions as F

from imoflow.functions.keys import fingerprint
from imoflow.operators import landing as lx
from imoflow.operators import normalize as nx
from imoflow.operators.common import first_by
from imoflow.plans import daily, jobs
from imoflow.session import new_run_folder
from imoflow.sources.schemas import LISTING_BATCHES
from imoflow.sources.store import Store
from imoflow.sources.tables import read_table

FEEDS = "feed_id int, feed_rank int, platform string, origin string, start_url string, transaction_type string, property_type string"


def batch(spark, rows):
    full = []
    for r in rows:
        d = dict(record_id=None, feed_id=1, platform="OLX", url=None, county="Cluj", city="Cluj-Napoca", area=50, floor="1",
                 build_period=None, build_year=None, layout=None, rooms="2", price=100, transaction_type="vanzare",
                 property_type="Apartament", seen_on=None, image_urls="", landed_at=None)
        d.update(r)
        full.append(tuple(d[f.name] for f in LISTING_BATCHES.fields))
    return spark.createDataFrame(full, LISTING_BATCHES)


def feeds(spark):
    return spark.createDataFrame([(1, 1, "OLX", "o", "s", None, None), (2, 0, "Storia", "o", "s", None, None)], FEEDS)


def test_first_writer_and_rejects(spark):
    import datetime as dt

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [
        dict(record_id=1, seen_on=d2, price=100, url="b"),
        dict(record_id=2, seen_on=d1, price=200, url="z", feed_id=1),
        dict(record_id=3, seen_on=d1, price=300, url="y", feed_id=2),   # same day, lower feed rank wins
        dict(record_id=4, seen_on=d1, price=400, url="y", feed_id=2, county="CLUJ"),  # case does not matter in the key
        dict(record_id=5, seen_on=d1, price=0, city="X"),
        dict(record_id=6, seen_on=d1, price=5, city="  "),
        dict(record_id=3, seen_on=d1, price=300, url="y", feed_id=2),   # an exact repeat
    ]
    store = Store(spark, new_run_folder(spark, "t-land"))
    counts = lx.land_into_store(store, batch(spark, rows), feeds(spark))
    landed = store.table("raw_listings").collect()
    assert len(landed) == 1 and landed[0].record_id == 3
    assert counts == {"valid": 4, "invalid": 2, "inserted": 1, "duplicate": 3}
    reasons = sorted(r.reason for r in store.table("landing_rejects").collect())
    assert reasons == ["bad_price", "no_location"]
    again = lx.land_into_store(store, batch(spark, rows), feeds(spark))
    assert again["inserted"] == 0 and store.table("raw_listings").count() == 1


def test_incremental_equals_one_run(spark, small):
    # Each day is a run of its own, so a few weeks do.
    b, f = read_table(spark, small, "listing_batches").filter("seen_on < '2024-02-10'"), read_table(spark, small, "feeds")
    one = set(tuple(r) for r in lx.land_rows(b, f).select("raw_id", "record_id", "price", "seen_on", "platform", "url").collect())
    store = Store(spark, new_run_folder(spark, "t-inc"))
    assert daily.land_day_by_day(store, b, f, stop_after=10) == 10
    daily.land_day_by_day(store, b, f)
    assert daily.land_day_by_day(store, b, f) == 0
    got = set(tuple(r) for r in store.table("raw_listings").select("raw_id", "record_id", "price", "seen_on", "platform", "url").collect())
    assert got == one


def test_split_normalization_equals_one(spark, small):
    b, f = read_table(spark, small, "listing_batches"), read_table(spark, small, "feeds")
    one = Store(spark, new_run_folder(spark, "t-norm1"))
    lx.land_into_store(one, b, f)
    nx.normalize_store(one)
    nx.normalize_store(one)
    two = jobs._split_store(spark, small, "t-norm2")
    for table in ("counties", "localities", "listings", "listing_images", "history_open", "layouts"):
        a = set(tuple(r) for r in one.table(table).collect())
        c = set(tuple(r) for r in two.table(table).collect())
        assert a == c, table
    assert one.table("raw_listings").filter(~F.col("processed")).count() == 0
    keys = {(r.table_name, r.constraint_name): r.n_bad for r in jobs.check_keys(spark, small).collect()}
    assert all(v == 0 for v in keys.values()), keys


def test_runs_on_a_growing_table_lose_no_listing(spark, small, tmp_path):
    batches, feeds = read_table(spark, small, "listing_batches").filter("seen_on < '2024-02-01'"), read_table(spark, small, "feeds")
    first = batches.filter("landed_at < '2024-01-20'")
    wanted = {r["raw_id"] for r in lx.land_rows(batches, feeds).select("raw_id").collect()}
    store = Store(spark, str(tmp_path / "landing"))
    daily.land_day_by_day(store, first, feeds)
    daily.land_day_by_day(store, batches, feeds)
    landed = [r["raw_id"] for r in store.table("raw_listings").select("raw_id").collect()]
    assert sorted(landed) == sorted(wanted)
    observations = read_table(spark, small, "observations").filter("observed_on < '2024-02-01'")
    loop = Store(spark, str(tmp_path / "loop"))
    daily.run_daily_loop(loop, first, feeds, observations.filter("observed_on < '2024-01-20'"))
    daily.run_daily_loop(loop, batches, feeds, observations)
    last = observations.agg({"observed_on": "max"}).first()[0]
    due = {r["raw_id"] for r in lx.land_rows(batches, feeds).filter(F.col("seen_on") <= F.lit(last)).select("raw_id").collect()}
    assert due <= {r["raw_id"] for r in loop.table("listings").select("raw_id").collect()}


def test_ordering_columns_are_moved_once(spark):
    rows = spark.createDataFrame([("k", 2, "b"), ("k", 1, "c"), ("k", 1, "a")], "key string, day int, url string")
    chosen = first_by(rows, ["key"], ["day", "url"], ["url", "day"])
    assert [tuple(r) for r in chosen.collect()] == [("k", "a", 1)]


def test_fingerprints_travel_packed(spark):
    given = batch(spark, [dict(record_id=1, url="a"), dict(record_id=2, url="b", area=60), dict(record_id=3, url="c")])
    landed = lx.land_rows(given, feeds(spark), ["record_id"])
    assert "unhex" in landed._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["raw_id"], r["record_id"]) for r in landed.collect()} == {tuple(r) for r in given.filter("record_id < 3").select(fingerprint(), "record_id").collect()}
