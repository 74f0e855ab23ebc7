"""Erasing ads on request: from the raw tables, and from the landing, listings, history and images built from them.

An ad is a url up to its first '?' or '#', as ads are also stored with tracking parameters. The store remembers the ads that
were erased, and ``without_erased`` keeps later deliveries of them out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.operators import listing_state as ls
from imoflow.sources.store import Store

# Raw tables: the id that copies of a row share, when a row arrived, and the urls under which it may hold an ad.
# Index pages list many ads and hold none.
RAW_TABLES = {
    "listing_batches": ("record_id", "landed_at", ["url"]),
    "repost_batches": ("repost_id", "landed_at", ["url"]),
    "page_snapshots": ("snapshot_id", "fetched_at", ["if(kind = 'index', null, url)", "if(kind = 'index', null, final_url)"]),
    "listing_fields": ("field_id", "cast(scraped_on as timestamp_ntz)", ["url"]),
    "observations": ("obs_id", "checked_at", ["url"]),
}


# Most ads or fingerprints that are sent to every task, so that the raw tables need not be moved to meet them.
FEW_ADS = 1_000_000


def _kept_small(rows: DataFrame) -> DataFrame:
    """Rows worked out once, and sent to every task that needs them unless there are very many."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= FEW_ADS else rows


def _ad(url: str) -> str:
    return rf"regexp_extract({url}, '^[^?#]*', 0)"


def requested_ads(removals: DataFrame) -> DataFrame:
    """Each ad to erase with the time of its first request."""
    asked = removals.filter("kind = 'listing' and url is not null")
    return asked.groupBy(F.expr(_ad("url")).alias("ad")).agg(F.min("requested_at").alias("requested_at"))


def without_ads(rows: DataFrame, ads: DataFrame, key: str = "record_id", urls: list[str] = ["url"]) -> DataFrame:
    """Rows that belong to none of the ads under any of their urls."""
    columns = rows.columns
    for url in urls:
        # Rows without a url are spread by their own key, or they would all meet in one task.
        keyed = rows.withColumn("_ad", F.expr(f"coalesce({_ad(url)}, concat('? ', {key}))"))
        rows = keyed.join(ads.select(F.col("ad").alias("_ad")), "_ad", "left_anti").select(columns)
    return rows


def without_erased(store: Store, rows: DataFrame, table: str) -> DataFrame:
    """Newly delivered rows of a raw table without the ads that were erased from the store."""
    return _kept(table, rows, store.table("erased_ads")) if store.has("erased_ads") else rows


def _kept(table: str, rows: DataFrame, ads: DataFrame) -> DataFrame:
    key, _, urls = RAW_TABLES[table]
    return without_ads(rows, ads, key, urls)


def found_rows(raw: dict[str, DataFrame], ads: DataFrame) -> DataFrame:
    """For each ad and raw table: its rows that arrived by the request, and those that came later. Copies count once."""

    def found(name: str) -> DataFrame:
        key, arrived, urls = RAW_TABLES[name]
        ad = F.explode(F.expr(f"array_distinct(array({', '.join(_ad(u) for u in urls)}))"))
        rows = raw[name].select(F.col(key).cast("bigint").alias("id"), F.expr(arrived).alias("arrived_at"), ad.alias("ad")).filter("ad is not null")
        rows = rows.join(ads, "ad").groupBy("ad", "id").agg(F.min(F.expr("arrived_at <= requested_at")).alias("in_time"))
        return rows.groupBy("ad").agg(F.count_if("in_time").alias("n_erased"), F.count_if(~F.col("in_time")).alias("n_refused")).withColumn("table_name", F.lit(name))

    every = ads.withColumn("table_name", F.explode(F.array(*[F.lit(n) for n in RAW_TABLES])))
    out = every.join(reduce(DataFrame.unionByName, [found(n) for n in RAW_TABLES]), ["ad", "table_name"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select(F.col("ad").alias("url"), "table_name", F.to_date("requested_at").alias("requested_on"), count("n_erased"), count("n_refused"))


def build_listings(store: Store, raw: dict[str, DataFrame], feeds: DataFrame) -> None:
    """Land all delivered records and bring each listing's history up to date with all results, in one commit."""
    good, bad = ls.prepared_records(raw["listing_batches"], feeds)
    store.commit(replaces=_tables(ls.chosen_records(good, None), raw["observations"]) | {"landing_rejects": bad})


def _tables(chosen: DataFrame, observations: DataFrame) -> dict[str, DataFrame]:
    return {
        "raw_listings": chosen.select("record.landing.*"),
        "listings": ls.replay_checks(chosen.select("record.listing.*"), observations),
        "listing_images": ls.images(chosen),
    }


def erase_ads(store: Store, raw: dict[str, DataFrame], feeds: DataFrame, removals: DataFrame) -> None:
    """Write the raw tables without the requested ads and correct what was built from them, in one commit.

    Only a fingerprint whose landed record belongs to an erased ad can change: its next record lands in its place, with the history
    that record's own url gives it, or nothing does. All other listings stay as stored. The table ``erasures`` says what was found.
    """
    ads = requested_ads(removals)
    if store.has("erased_ads"):
        ads = ads.unionByName(store.table("erased_ads")).groupBy("ad").agg(F.min("requested_at").alias("requested_at"))
    ads = _kept_small(ads)
    kept = {name: _kept(name, rows, ads) for name, rows in raw.items()}

    landed = store.table("raw_listings")
    gone = _kept_small(landed.withColumn("ad", F.expr(_ad("url"))).join(ads, "ad", "left_semi").select("raw_id"))
    others, _ = ls.prepared_records(kept["listing_batches"], feeds)
    next_ones = ls.chosen_records(others.join(gone, "raw_id", "left_semi"), None).checkpoint()
    corrected = {
        name: store.table(name).join(gone, "raw_id", "left_anti").select(new.columns).unionByName(new)
        for name, new in _tables(next_ones, kept["observations"]).items() if store.has(name)
    }
    rejects = {"landing_rejects": without_ads(store.table("landing_rejects"), ads)}
    store.commit(replaces=kept | corrected | rejects | {"erased_ads": ads, "erasures": found_rows(raw, ads)})
