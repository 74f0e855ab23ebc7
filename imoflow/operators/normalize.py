"""Normalization of landed rows into dimensions, the listing fact, seeded history and images.

Surrogate keys are hashes of natural keys, so the fact resolves its dimension keys by
computing them from the canonical names instead of joining the dimension tables: no
shuffle and no broadcast is needed to load the fact, and split or repeated loads agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.functions.keys import key64, natural_key
from imoflow.functions.text import canonical_place, classify_property, ground_floor_to_zero
from imoflow.operators.places import with_clean_places
from imoflow.session import saved
from imoflow.sources.schemas import ACTIVE, IMAGE_URL_MAX_LENGTH
from imoflow.sources.store import Store

DIMENSIONS = {
    # table: (source column of the canonical batch, key column)
    "property_types": ("property_class", "property_type_id"),
    "transaction_types": ("transaction_type", "transaction_type_id"),
    "build_periods": ("build_period", "build_period_id"),
    "layouts": ("layout", "layout_id"),
}

FACT_COLUMNS = [
    "listing_id", "raw_id", "locality_id", "property_type_id", "transaction_type_id", "build_period_id",
    "layout_id", "area", "floor", "build_year", "layout", "price", "published_on",
]


def pending_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that normalization has not processed yet."""
    return landed.filter(~F.col("processed"))


def canonical_batch(rows: DataFrame, keep: list[str] = []) -> DataFrame:
    """The landed rows with every normalized value computed once, and the columns to ``keep``."""
    county = canonical_place("county")
    city = canonical_place("city")
    return rows.select(
        *[c for c in ("raw_id", "record_id", "url", "platform", "rooms", "image_urls", *keep) if c in rows.columns],
        county.alias("county_name"),
        city.alias("locality_name"),
        classify_property("property_type").alias("property_class"),
        "transaction_type", "build_period", "layout", "area",
        ground_floor_to_zero("floor").alias("floor"),
        "build_year", "price", F.col("seen_on").alias("published_on"),
    )


def with_keys(batch: DataFrame) -> DataFrame:
    """Add every surrogate key of a canonical batch."""
    out = batch.withColumn("listing_id", key64("raw_id"))
    out = out.withColumn("county_id", key64("county_name"))
    out = out.withColumn("locality_id", key64(natural_key("county_name", "locality_name")))
    for _, (src, key) in DIMENSIONS.items():
        out = out.withColumn(key, key64(src))
    return out


def county_rows(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("county_name").isNotNull()).select(F.col("county_name").alias("name")).distinct().withColumn(
        "county_id", key64("name")
    )


def locality_rows(batch: DataFrame) -> DataFrame:
    pairs = batch.filter(F.col("county_name").isNotNull() & F.col("locality_name").isNotNull()).select(
        F.col("county_name").alias("county"), F.col("locality_name").alias("name")
    ).distinct()
    return pairs.withColumn("county_id", key64("county")).withColumn("locality_id", key64(natural_key("county", "name")))


def dimension_rows(batch: DataFrame, table: str) -> DataFrame:
    src, key = DIMENSIONS[table]
    return batch.filter(F.col(src).isNotNull()).select(F.col(src).alias("name")).distinct().withColumn(key, key64("name"))


def dimension_names() -> Column:
    """Names that a keyed row uses, of all dimensions: dimension, id, parent_id (a locality's county) and name."""

    def entry(dimension: str, key: str, name: str, parent: str = "cast(null as bigint)") -> str:
        return f"struct('{dimension}' as dimension, {key} as id, {parent} as parent_id, {name} as name)"

    entries = [entry("counties", "county_id", "county_name"), entry("localities", "locality_id", "locality_name", "county_id")]
    entries += [entry(table, key, name) for table, (name, key) in DIMENSIONS.items()]
    return F.expr(f"filter(array({', '.join(entries)}), x -> x.name is not null)")


def unseen(new: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing``: existing rows never change."""
    if existing is None:
        return new
    return new.join(existing.select(*keys), keys, "left_anti")


def fact_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select(*FACT_COLUMNS)


def seed_rows(facts: DataFrame) -> DataFrame:
    """Version 1, activ, at the listing's price from its publication date, still open."""
    return facts.select(
        "listing_id", "raw_id", F.lit(1).alias("version"), "price", F.lit(ACTIVE).alias("status"),
        F.col("published_on").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
    )


def image_tokens(batch: DataFrame) -> DataFrame:
    """Every ';'-separated token of a non-empty image list, with its 0-based position."""
    return batch.filter(F.col("image_urls").isNotNull() & (F.col("image_urls") != "")).select(
        "listing_id", "raw_id", F.posexplode(F.split("image_urls", ";", -1)).alias("position", "url")
    )


def split_images(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(image rows, quarantined tokens longer than the image table allows)."""
    tokens = image_tokens(batch)
    too_long = F.length("url") > IMAGE_URL_MAX_LENGTH
    return tokens.filter(~too_long), tokens.filter(too_long).withColumn("reason", F.lit("url_too_long"))


def normalize_store(store: Store, checkpoint: bool = True, counts: bool = False) -> dict:
    """Normalize every pending landed row in one commit.

    The pending batch is canonicalized once and written, then read by the six dimension
    upserts, the fact, the history seeds and the image rows. Landing segments that held
    pending rows are rewritten with their rows flagged processed. All tables commit together.
    """
    processed_segments = set(store.meta.get("processed_segments", []))
    pending_segments = [s for s in store.segments("raw_listings") if s not in processed_segments]
    if not pending_segments:
        return {"listings": 0}
    pending_landed = store.read_segments("raw_listings", pending_segments)
    batch = canonical_batch(pending_rows(pending_landed))
    if "county_aliases" in store.meta:  # spellings were merged before
        batch = with_clean_places(batch, "county_name", "locality_name", store.meta["county_aliases"])
    batch = with_keys(batch)

    def existing(name):
        return store.table(name) if store.has(name) else None

    # Whether a row has a fact already is found out once, before the batch is kept; what follows only filters it.
    old_facts = existing("listings")
    if old_facts is None:
        batch = batch.withColumn("_loaded", F.lit(False))
    else:
        loaded = old_facts.select("raw_id", F.lit(True).alias("_loaded"))
        batch = batch.join(loaded, "raw_id", "left").withColumn("_loaded", F.coalesce("_loaded", F.lit(False)))
    if checkpoint:
        batch = saved(batch, "pending")

    # A fact needs its county and locality (always present for validated rows).
    new = batch.filter(F.col("county_name").isNotNull() & F.col("locality_name").isNotNull() & ~F.col("_loaded"))
    new_facts = fact_rows(new)
    have_history = existing("history_open")
    seeds = seed_rows(new_facts)
    if have_history is not None:
        seeds = seeds.join(have_history.select("listing_id"), "listing_id", "left_anti")
    images, image_rejects = split_images(new)
    if existing("listing_images") is not None:
        images = images.join(existing("listing_images").select("listing_id", "url"), ["listing_id", "url"], "left_anti")

    appends = {
        "counties": unseen(county_rows(batch), existing("counties"), ["name"]),
        "localities": unseen(locality_rows(batch), existing("localities"), ["county", "name"]),
        "listings": new_facts,
        "history_open": seeds,
        "listing_images": images,
        "image_rejects": image_rejects,
    }
    for table in DIMENSIONS:
        appends[table] = unseen(dimension_rows(batch, table), existing(table), ["name"])

    # Flag exactly the pending rows that now have a fact, which are those with both names; any other row stays pending.
    has_fact = canonical_place("county").isNotNull() & canonical_place("city").isNotNull()
    flagged = pending_landed.withColumn("processed", F.col("processed") | has_fact)
    kept = processed_segments - set(pending_segments)

    def processed_after(tables):
        rewritten = tables["raw_listings"]["segments"][-1]
        return {"processed_segments": sorted(kept | {rewritten})}

    store.commit(appends=appends, rewrites={"raw_listings": (pending_segments, flagged)}, meta=processed_after)
    return {"listings": store.last_segment("listings").count()} if counts else {}
