"""Merging of place spellings and the key audit, on rows made up for the test."""

import datetime as dt

from imoflow.operators import audit, landing, normalize, places
from imoflow.session import new_run_folder
from imoflow.sources.schemas import LISTING_BATCHES
from imoflow.sources.store import Store

FEEDS = "feed_id int, feed_rank int, platform string, origin string, start_url string, transaction_type string, property_type string"


def load(spark, store, given, first=0):
    """Land and normalize one listing for each (county, city)."""
    day = dt.date(2024, 1, 1)
    rows = []
    for i, (county, city) in enumerate(given, first):
        row = dict(record_id=i, feed_id=1, platform="OLX", url=f"u{i}", county=county, city=city, area=30 + i, price=100, transaction_type="vanzare", property_type="Casa", seen_on=day,
                   image_urls="a;b", landed_at=dt.datetime(2024, 1, 1))
        rows.append(tuple(row.get(f.name) for f in LISTING_BATCHES.fields))
    feeds = spark.createDataFrame([(1, 0, "OLX", "o", "s", None, None)], FEEDS)
    landing.land_into_store(store, spark.createDataFrame(rows, LISTING_BATCHES), feeds, counts=False)
    normalize.normalize_store(store)


def faults(store):
    return {(r.table_name, r.constraint_name): r.n_bad for r in audit.check_keys(audit.store_tables(store)).collect()}


def test_spellings_merge_once_and_for_later_loads(spark):
    store = Store(spark, new_run_folder(spark, "places"))
    load(spark, store, [
        ("Cluj", "Turda"), ("Judetul Cluj,", "Turda ,"), ("judetul  judetul cluj", "TURDA"), ("Cluj", "Cluj  Napoca"), ("Cluj", "Cluj Napoca"),
        ("București", "Sectorul 3"), ("Municipiul Bucuresti", "Bucuresti, Sector 3"), ("Bucuresti Ilfov", "Sector 3"), ("Bucuresti", ","), ("Bucuresti", "Bucuresti"), (",", "Turda"),
    ])
    want = {
        ("Cluj", "Turda"): (3, 3), ("Cluj", "Cluj Napoca"): (2, 2), ("Bucuresti", "Bucuresti, Sector 3"): (3, 3), ("Bucuresti", ","): (1, 1),
        ("Bucuresti", "Bucuresti"): (1, 1), (",", "Turda"): (1, 1),
    }
    places.merge_places(store)
    merged = lambda: {(r.county, r.locality): (r.n_merged, r.n_listings) for r in places.merged_places(store).collect()}
    assert merged() == want
    assert not any(faults(store).values())
    assert {r.name for r in store.table("counties").collect()} == {"Cluj", "Bucuresti", ","}

    load(spark, store, [("JUDETUL CLUJ", "turda,"), ("Municipiul București", "Sectorul 4")], first=50)
    assert not any(faults(store).values())
    places.merge_places(store)
    assert merged() == {k: (1, n) for k, (_, n) in want.items()} | {("Cluj", "Turda"): (1, 4), ("Bucuresti", "Bucuresti, Sector 4"): (1, 1)}


def test_audit_finds_planted_faults(spark):
    store = Store(spark, new_run_folder(spark, "faults"))
    load(spark, store, [("Cluj", "Turda"), ("Cluj", "Dej"), ("Alba", "Aiud")])
    tables = audit.store_tables(store)
    assert len(faults(store)) == 24 and not any(faults(store).values())
    tables["counties"] = tables["counties"].filter("name = 'Cluj'").unionByName(tables["counties"].filter("name = 'Cluj'"))
    tables["listing_history"] = tables["listing_history"].selectExpr("cast(null as int) as version", "listing_id")
    tables["listings"] = tables["listings"].filter("area != 30")
    found = {(r.table_name, r.constraint_name): r.n_bad for r in audit.check_keys(tables).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("counties", "pk"): 2, ("counties", "unique_name"): 2, ("localities", "fk_county_id"): 1, ("listing_history", "pk"): 3,
        ("listing_history", "fk_listing_id"): 1, ("listing_images", "fk_listing_id"): 2,
    }
