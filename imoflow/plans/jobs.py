"""Jobs over a folder of input tables: one function ``(spark, folder) -> DataFrame`` per job.

Each job reads the tables it needs with their declared schemas and composes the operators.
Jobs that must persist state (landing, normalization, daily loops) write into a fresh run
folder under the session's shared work folder (``spark.checkpoint.dir``) and return what they
committed there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.functions import text
from imoflow.functions.keys import fingerprint as fingerprint_key
from imoflow.functions.keys import key64, natural_key
from imoflow.operators import fields as fx
from imoflow.operators import erasure, identity, places, rejects
from imoflow.operators import history as hx
from imoflow.operators import landing as lx
from imoflow.operators import normalize as nx
from imoflow.operators import reports as rpt
from imoflow.operators import audit
from imoflow.session import new_run_folder
from imoflow.operators import refresh as rx
from imoflow.sources.schemas import ACTIVE, CHANGED, HISTORY_COLUMNS, INACTIVE, LANDING_COLUMNS
from imoflow.sources import html
from imoflow.sources import selectors as sel
from imoflow.sources.store import Store
from imoflow.sources.tables import read_table

# Default dates of the date-parameterized jobs.
DEFAULT_AS_OF = dt.date(2024, 5, 1)
DEFAULT_CHECK_DAY = dt.date(2024, 4, 1)
DEFAULT_STALE_DAY = dt.date(2024, 6, 30)
STALE_AFTER_DAYS = 14
SPLIT_LOAD_DAY = dt.date(2024, 4, 1)

# Landing columns that the history needs, and those that name a listing.
HISTORY_INPUTS = ["url", "seen_on", "price"]
WITHOUT_IMAGES = [c for c in LANDING_COLUMNS if c != "image_urls"]


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _records(spark, folder) -> DataFrame:
    """Delivered listing records, exact repeats once."""
    return lx.distinct_records(_t(spark, folder, "listing_batches"))


# -- cleaning rules over listing records --------------------------------------------------------


def fold_diacritics(spark: SparkSession, folder: str) -> DataFrame:
    """Counties and cities with Romanian diacritics replaced by plain letters."""
    return _records(spark, folder).select(
        "record_id", text.fold_diacritics("county").alias("county"), text.fold_diacritics("city").alias("city")
    )


def canonical_place(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical spelling of each record's county and city."""
    return _records(spark, folder).select(
        "record_id", text.canonical_place("county").alias("county"), text.canonical_place("city").alias("city")
    )


def parse_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Floors normalized to Demisol, Parter, Mansarda or a number."""
    return _records(spark, folder).select("record_id", text.parse_floor("floor").alias("floor"))


def year_to_period(spark: SparkSession, folder: str) -> DataFrame:
    """Construction year read from text and its period label."""
    year = text.first_year("build_year")
    return _records(spark, folder).select("record_id", year.alias("year"), text.year_to_period(year).alias("build_period"))


def classify_property(spark: SparkSession, folder: str) -> DataFrame:
    """Five property classes from free-text types."""
    return _records(spark, folder).select("record_id", text.classify_property("property_type").alias("property_class"))


def ground_floor_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Ground floor written as '0'."""
    return _records(spark, folder).select("record_id", text.ground_floor_to_zero("floor").alias("floor"))


def fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute fingerprint of each record."""
    return _records(spark, folder).select("record_id", fingerprint_key().alias("raw_id"))


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record may land, and why not."""
    return lx.validation_reason(_records(spark, folder)).select("record_id", "valid", "reason")


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every NOT NULL and length violation of the landing table's rules.

    Rows that break a rule are written apart from the accepted ones, with what they break.
    """
    checked = lx.with_violations(_t(spark, folder, "listing_batches"))
    store = Store(spark, new_run_folder(spark, "schema"))
    good = F.size("violations") == 0
    store.commit(appends={"accepted": checked.filter(good).drop("violations"), "schema_rejects": checked.filter(~good)})
    return lx.schema_violations(store.table("schema_rejects"))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row tagged with its feed's rank."""
    return lx.with_feed_rank(_t(spark, folder, "listing_batches"), _t(spark, folder, "feeds")).select(
        "record_id", "feed_id", "feed_rank"
    )


# -- cleaning rules over extracted fields -------------------------------------------------------


def _fields(spark, folder, platform=None) -> DataFrame:
    df = _t(spark, folder, "listing_fields")
    return df if platform is None else df.filter(F.col("platform") == platform)


def _without_rejects(df: DataFrame, fails, reason: str) -> DataFrame:
    """Write the rows that fail, with their reason, to a store of their own; return the others."""
    fails = F.coalesce(fails, F.lit(False))
    store = Store(df.sparkSession, new_run_folder(df.sparkSession, f"rejects-{reason}"))
    store.commit(appends={"extraction_rejects": df.filter(fails).withColumn("reason", F.lit(reason))})
    return df.filter(~fails)


def clean_location(spark: SparkSession, folder: str) -> DataFrame:
    """OLX city and county cleaned; both NULL when either is blank."""
    city, county = fx.clean_location(F.col("city_text"), F.col("county_text"))
    return _fields(spark, folder, fx.OLX).select("field_id", city.alias("city"), county.alias("county"))


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Whole price from each displayed price text."""
    return _fields(spark, folder).select("field_id", text.parse_price("price_text").alias("price"))


def parse_area(spark: SparkSession, folder: str) -> DataFrame:
    """Whole area of each area text, by position."""
    return (
        _fields(spark, folder)
        .select("field_id", F.posexplode("area_texts").alias("position", "t"))
        .select("field_id", F.col("position").cast("int").alias("position"), text.parse_area("t").alias("area"))
    )


def detect_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Layout named in each description."""
    return _fields(spark, folder).select("field_id", text.detect_layout("description").alias("layout"))


def extract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """imobiliare.ro construction year and rooms from labelled cells."""
    en = fx.extract_numbers(F.col("detail_cells"))
    return _fields(spark, folder, fx.IMOBILIARE).select("field_id", en["build_year"].alias("build_year"), en["rooms"].alias("rooms"))


def classify_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """OLX transaction type, property type and rooms from breadcrumbs."""
    cb = fx.classify_breadcrumbs(F.col("crumbs"))
    return _fields(spark, folder, fx.OLX).select(
        "field_id", cb["transaction_type"].alias("transaction_type"), cb["property_type"].alias("property_type"),
        cb["rooms"].alias("rooms"),
    )


def pivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """OLX attribute lines pivoted to columns; rows with an unreadable area line are quarantined."""
    df = _without_rejects(_fields(spark, folder, fx.OLX), fx.olx_area_unreadable(F.col("attribute_lines")), "area")
    cb = fx.classify_breadcrumbs(F.col("crumbs"))
    pv = fx.pivot_attributes(F.col("attribute_lines"), F.col("rooms_line"), cb["property_type"])
    return df.select("field_id", *[pv[c].alias(c) for c in ("area", "floor", "build_period", "layout", "rooms")])


def breadcrumb_location(spark: SparkSession, folder: str) -> DataFrame:
    """imobiliare.ro type, county and city by breadcrumb position; 2-3 crumbs quarantined."""
    df = _without_rejects(_fields(spark, folder, fx.IMOBILIARE), fx.breadcrumbs_fail(F.col("crumbs")), "breadcrumbs")
    bc = fx.breadcrumb_location(F.col("crumbs"))
    return df.select("field_id", bc["property_type"].alias("property_type"), bc["county"].alias("county"), bc["city"].alias("city"))


def first_keyword_item(spark: SparkSession, folder: str) -> DataFrame:
    """imobiliare.ro layout from the first amenity naming one."""
    return _fields(spark, folder, fx.IMOBILIARE).select("field_id", fx.first_keyword_item(F.col("amenities")).alias("layout"))


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    """Storia address parts, city and county."""
    sa = fx.split_address(F.col("address"))
    return _fields(spark, folder, fx.STORIA).select("field_id", sa["parts"].alias("parts"), sa["city"].alias("city"), sa["county"].alias("county"))


def first_valid_area(spark: SparkSession, folder: str) -> DataFrame:
    """Storia area from the first area text with a non-zero number."""
    return _fields(spark, folder, fx.STORIA).select("field_id", fx.first_valid_area(F.col("area_texts")).alias("area"))


def dispatch_details(spark: SparkSession, folder: str) -> DataFrame:
    """Storia detail cells routed to floor, year, period and rooms."""
    dd = fx.dispatch_details(F.col("detail_cells"))
    return _fields(spark, folder, fx.STORIA).select(
        "field_id", *[dd[c].alias(c) for c in ("floor", "build_year", "build_period", "rooms")]
    )


def collect_images(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted gallery images per record, first occurrence kept, ';'-joined."""
    return _fields(spark, folder).select("field_id", fx.collect_images(F.col("platform"), F.col("image_srcs")).alias("image_urls"))


def capital_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Bucharest city names rewritten in each portal's style."""
    df = _fields(spark, folder).filter(F.col("platform").isin(fx.IMOBILIARE, fx.STORIA))
    df = df.filter(~((F.col("platform") == fx.IMOBILIARE) & fx.breadcrumbs_fail(F.col("crumbs"))))
    df = fx.portal_location(df)
    city, county = fx.clean_location(F.col("raw_city"), F.col("raw_county"))
    out = df.select("field_id", county.alias("county"), fx.capital_city(F.col("platform"), county, city, F.col("_sa.parts")).alias("city"))
    return out.filter(F.col("county").isNotNull())


def _fields_with_feed(spark, folder) -> DataFrame:
    feeds = _t(spark, folder, "feeds").select(
        "feed_id",
        F.col("platform").alias("feed_platform"),
        F.col("transaction_type").alias("feed_transaction_type"),
        F.col("property_type").alias("feed_property_type"),
    )
    return _fields(spark, folder).join(feeds, "feed_id", "left")


def stamp_records(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Records stamped with their feed's platform and types, run date and unprocessed flag."""
    df = _fields_with_feed(spark, folder)
    seen = F.lit(hx.as_date(run_date)) if run_date is not None else F.col("scraped_on")
    return df.select(
        "field_id", "url", F.col("feed_platform").alias("platform"), seen.alias("seen_on"), F.lit(False).alias("processed"),
        F.col("feed_transaction_type").alias("transaction_type"), F.col("feed_property_type").alias("property_type"),
    )


def quarantine_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fail their portal's extraction, with the first reason; the others are landed."""
    good, bad = fx.records_from_fields(_fields_with_feed(spark, folder), None)
    store = Store(spark, new_run_folder(spark, "extraction"))
    lx.land_into_store(store, keep_extracted(store, good, bad), _t(spark, folder, "feeds"), counts=False)
    return store.table("extraction_rejects").select("field_id", "platform", "reason")


def keep_extracted(store: Store, good: DataFrame, bad: DataFrame) -> DataFrame:
    """Commit extracted records, and rejects with their reason; return the records shaped like listing batches.

    Landing reads the written records, so they aren't extracted again for each of its tables.
    """
    store.commit(appends={"extracted": good, "extraction_rejects": bad})
    return as_batch(store.last_segment("extracted"))


def as_batch(extracted: DataFrame) -> DataFrame:
    """Extracted records in the shape of listing batches."""
    return extracted.select(
        F.col("field_id").alias("record_id"), "feed_id", "platform", "url", "county", "city", "area", "floor",
        "build_period", "build_year", "layout", "rooms", "price", "transaction_type", "property_type", "seen_on",
        "image_urls", F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )


def records_from_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Full listing records of all portals from extracted field texts."""
    good, _ = fx.records_from_fields(_fields_with_feed(spark, folder), None)
    return good


# -- landing ---------------------------------------------------------------------------------


def landed_rows(spark: SparkSession, folder: str, columns: list[str] = LANDING_COLUMNS) -> DataFrame:
    """The landing table over all listing batches (first writer wins per fingerprint), or some of its columns."""
    return lx.land_rows(_t(spark, folder, "listing_batches"), _t(spark, folder, "feeds"), columns)


def _advertised(spark, folder) -> DataFrame:
    """Valid records of first and repeated ads, keyed by fingerprint."""
    ads = _t(spark, folder, "listing_batches").unionByName(_t(spark, folder, "repost_batches").drop("repost_id"), allowMissingColumns=True)
    return lx.keyed_valid_rows(ads, _t(spark, folder, "feeds"))[0]


def flats_of(records: DataFrame) -> DataFrame:
    """The flat of every fingerprint in the records.

    Fingerprints are packed into 32 bytes, in the same order as their 64 hex digits, as the grouping moves them many times.
    """
    found = identity.flats(records.select(F.unhex("raw_id").alias("raw_id"), "url", "seen_on"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("raw_id", "flat_id")})


def flat_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints grouped by flat, so that respelled, corrected and reposted ads count once."""
    return flats_of(_advertised(spark, folder))


def portal_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Flats advertised at different prices on different portals."""
    records = _advertised(spark, folder).withColumn("raw_id", F.unhex("raw_id"))
    gaps = identity.portal_price_gap(records, identity.flats(records, summary=False))
    return gaps.withColumn("flat_id", F.lower(F.hex("flat_id")))


def reject_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, extracted record and delivered record that was rejected, and when its listing came through after all.

    The rejects are written beside the delivered records that were accepted, which go on to landing.
    """
    good, bad = lx.keyed_valid_rows(_records(spark, folder), _t(spark, folder, "feeds"))
    _, failed = fx.records_from_fields(_fields_with_feed(spark, folder), None)
    extracted = failed.select("field_id", "reason").join(_t(spark, folder, "listing_fields"), "field_id")
    reason = F.when(F.col("reason").startswith("too_long"), "too_long").otherwise(F.col("reason"))
    entry = lambda source, key, why, day: [F.lit(source).alias("source"), F.col(key).alias("source_id"), "url", why.alias("reason"), F.col(day).alias("rejected_on")]
    found = rejects.rejected_pages(_t(spark, folder, "page_snapshots"))
    found = found.unionByName(extracted.select(*entry("listing_fields", "field_id", F.col("reason"), "scraped_on")))
    found = found.unionByName(bad.select(*entry("listing_batches", "record_id", reason, "seen_on"))).dropDuplicates(["source", "source_id"])
    store = Store(spark, new_run_folder(spark, "register"))
    store.commit(appends={"rejects": found, "accepted": good})
    return rejects.with_recovery(store.table("rejects"), store.table("accepted"))


def land_listing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land all batches into a fresh store and return its landing table."""
    store = Store(spark, new_run_folder(spark, "landing"))
    lx.land_into_store(store, _t(spark, folder, "listing_batches"), _t(spark, folder, "feeds"))
    return store.table("raw_listings")


def pending_rows(spark: SparkSession, folder: str, day=SPLIT_LOAD_DAY) -> DataFrame:
    """Landed rows still pending after normalizing everything seen before ``day``."""
    landed = landed_rows(spark, folder, ["seen_on", "price"])
    return landed.filter(F.col("seen_on") >= F.lit(hx.as_date(day))).select("raw_id", "seen_on", "price")


def mark_processed(spark: SparkSession, folder: str, day=SPLIT_LOAD_DAY) -> DataFrame:
    """Processed flags after normalizing the rows seen before ``day`` and landing the rest."""
    store = Store(spark, new_run_folder(spark, "mark"))
    batches, feeds = _t(spark, folder, "listing_batches"), _t(spark, folder, "feeds")
    d = F.lit(hx.as_date(day))
    lx.land_into_store(store, batches.filter(F.col("seen_on") < d), feeds, counts=False)
    nx.normalize_store(store)
    lx.land_into_store(store, batches, feeds, counts=False)
    return store.table("raw_listings").select("raw_id", "processed")


# -- normalization -----------------------------------------------------------------------------


def normalized_batch(spark: SparkSession, folder: str, columns: list[str] = LANDING_COLUMNS) -> DataFrame:
    """Canonical values and keys of every landed row (no state written)."""
    return nx.with_keys(nx.canonical_batch(landed_rows(spark, folder, columns)))


def _split_store(spark, folder, purpose) -> Store:
    """A store loaded in two steps (rows seen before the split day, then the rest) and normalized after each."""
    store = Store(spark, new_run_folder(spark, purpose))
    batches, feeds = _t(spark, folder, "listing_batches"), _t(spark, folder, "feeds")
    lx.land_into_store(store, batches.filter(F.col("seen_on") < F.lit(SPLIT_LOAD_DAY)), feeds, counts=False)
    nx.normalize_store(store)
    lx.land_into_store(store, batches, feeds, counts=False)
    nx.normalize_store(store)
    return store


def upsert_counties(spark: SparkSession, folder: str) -> DataFrame:
    """County dimension after a two-step load."""
    return _split_store(spark, folder, "counties").table("counties").select("name", "county_id")


def upsert_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Locality dimension after a two-step load."""
    return _split_store(spark, folder, "localities").table("localities").select("county", "name", "county_id", "locality_id")


def _dimension(spark, folder, table, key) -> DataFrame:
    return nx.dimension_rows(normalized_batch(spark, folder, WITHOUT_IMAGES), table).select("name", key)


def upsert_build_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Construction periods, verbatim."""
    return _dimension(spark, folder, "build_periods", "build_period_id")


def upsert_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout texts, verbatim and case-sensitive."""
    return _dimension(spark, folder, "layouts", "layout_id")


def upsert_property_types(spark: SparkSession, folder: str) -> DataFrame:
    """Property classes."""
    return _dimension(spark, folder, "property_types", "property_type_id")


def upsert_transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction types."""
    return _dimension(spark, folder, "transaction_types", "transaction_type_id")


def load_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing fact after a two-step load."""
    facts = _split_store(spark, folder, "facts").table("listings")
    return facts.select("raw_id", *[c for c in nx.FACT_COLUMNS if c != "raw_id"])


def seed_history(spark: SparkSession, folder: str) -> DataFrame:
    """The opening activ row of every loaded listing."""
    return nx.seed_rows(nx.fact_rows(normalized_batch(spark, folder, WITHOUT_IMAGES))).select(
        "raw_id", "version", "status", "price", "valid_from", "valid_to"
    )


def explode_images(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered image rows of every landed listing (over-long URLs quarantined)."""
    images, _ = nx.split_images(normalized_batch(spark, folder))
    return images.select("raw_id", F.col("position").cast("int").alias("position"), "url")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys of counties, localities and listings from their natural keys."""
    natural = {"county": F.col("county_name"), "locality": natural_key("county_name", "locality_name"), "listing": F.col("raw_id")}
    each = F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), k.alias("natural_key")) for e, k in natural.items()]))
    keys = normalized_batch(spark, folder, WITHOUT_IMAGES).select(each.alias("k")).select("k.*")
    keys = keys.filter(F.col("natural_key").isNotNull()).distinct()
    return keys.withColumn("id", key64("natural_key"))


def normalize_store_from(spark: SparkSession, folder: str) -> Store:
    """Land everything into a fresh store and normalize it in one commit."""
    store = Store(spark, new_run_folder(spark, "normalized"))
    lx.land_into_store(store, _t(spark, folder, "listing_batches"), _t(spark, folder, "feeds"), counts=False)
    nx.normalize_store(store)
    return store


def store_listings(store: Store) -> DataFrame:
    """The fact with its dimension names joined back (dimensions broadcast after a size check)."""
    f = store.table("listings")
    loc = store.table("localities").select("locality_id", F.col("county").alias("county"), F.col("name").alias("locality"))
    out = f.join(loc, "locality_id", "left")
    for table, (src, key) in nx.DIMENSIONS.items():
        alias = {"property_class": "property_type", "layout": "layout_name"}.get(src, src)
        out = out.join(store.table(table).select(key, F.col("name").alias(alias)), key, "left")
    return out


def normalize_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize all landed rows into a fresh store; return the listings with their names."""
    store = normalize_store_from(spark, folder)
    return store_listings(store).select(
        "listing_id", "raw_id", "county", "locality", "property_type", "transaction_type", "build_period",
        F.col("layout_name").alias("layout"), "area", "floor", "build_year", "price", "published_on",
    )


# -- history -----------------------------------------------------------------------------------


def _listing_inputs(landed: DataFrame) -> DataFrame:
    return landed.select("raw_id", "url", F.col("seen_on").alias("published_on"), "price")


def replay(spark: SparkSession, folder: str, before=None, seen_until=None) -> DataFrame:
    """History replayed from observations (optionally only those before a day, listings seen until a day)."""
    landed = landed_rows(spark, folder, HISTORY_INPUTS)
    if seen_until is not None:
        landed = landed.filter(F.col("seen_on") <= F.lit(hx.as_date(seen_until)))
    obs = _t(spark, folder, "observations")
    if before is not None:
        obs = obs.filter(F.col("observed_on") < F.lit(hx.as_date(before)))
    return hx.replay_history(_listing_inputs(landed), hx.daily_observations(obs))


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price and status history over every observation day."""
    return replay(spark, folder)


def current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's active history row."""
    return hx.current_version(replay(spark, folder))


def listing_state_as_of(spark: SparkSession, folder: str, t=DEFAULT_AS_OF) -> DataFrame:
    """Price and status of each listing on a day."""
    return hx.state_as_of(replay(spark, folder), t)


def names_and_history(spark: SparkSession, folder: str, columns: list[str] = WITHOUT_IMAGES) -> tuple[DataFrame, DataFrame]:
    """Canonical values and price history of every listing, both from one landing choice."""
    landed = landed_rows(spark, folder, columns)
    history = hx.replay_history(_listing_inputs(landed), hx.daily_observations(_t(spark, folder, "observations")))
    return nx.with_keys(nx.canonical_batch(landed)), history


def active_listings_by_segment(spark: SparkSession, folder: str, t=DEFAULT_AS_OF) -> DataFrame:
    """Active listings and their mean price per county, class and transaction type on a day."""
    batch, history = names_and_history(spark, folder)
    state = hx.state_as_of(history, t).filter(F.col("status") == ACTIVE)
    names = batch.select(
        "raw_id", F.col("county_name").alias("county"), F.col("property_class").alias("property_type"), "transaction_type"
    )
    return (
        state.join(names, "raw_id")
        .groupBy("county", "property_type", "transaction_type")
        .agg(F.count("*").alias("n_active"), F.avg(F.col("price").cast("double")).alias("avg_price"))
    )


def price_movements(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest price and number of changes of each repriced listing."""
    h = replay(spark, folder)
    packed = F.struct("version", "price", "valid_from")
    agg = h.groupBy("raw_id").agg(
        F.count("*").alias("n"), F.min(packed).alias("first"), F.max(packed).alias("last")
    ).filter(F.col("n") >= 2)
    return agg.select(
        "raw_id",
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (F.col("n") - 1).cast("int").alias("n_changes"),
        (F.lit(100.0) * (F.col("last.price") - F.col("first.price")) / F.col("first.price")).cast("double").alias("change_pct"),
        F.col("last.valid_from").alias("last_change_on"),
    )


def days_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """Days from publication until found gone, per county."""
    batch, history = names_and_history(spark, folder)
    gone = history.filter(F.col("status") == INACTIVE).select("raw_id", "valid_to")
    names = batch.select("raw_id", F.col("county_name").alias("county"), "published_on")
    days = gone.join(names, "raw_id").select("county", F.datediff("valid_to", "published_on").alias("days"))
    return days.groupBy("county").agg(
        F.count("*").alias("n_gone"), F.avg(F.col("days").cast("double")).alias("avg_days"), F.max("days").cast("int").alias("max_days")
    )


def _watch_state(spark, folder, day):
    """(listings seen until day, history replayed from observations before day)."""
    landed = landed_rows(spark, folder, HISTORY_INPUTS).filter(F.col("seen_on") <= F.lit(hx.as_date(day)))
    listings = _listing_inputs(landed)
    obs = _t(spark, folder, "observations")
    hist = hx.replay_history(listings, hx.daily_observations(obs.filter(F.col("observed_on") < F.lit(hx.as_date(day)))))
    return listings, hist, obs


def select_watchlist(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """Listings to re-check on a day."""
    listings, hist, _ = _watch_state(spark, folder, day)
    return hx.watchlist(listings, hist)


def attach_observations(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """A day's results matched to watched listings by url."""
    listings, hist, obs = _watch_state(spark, folder, day)
    prices = hx.fact_prices(listings, hist)
    return hx.attach_observations(hx.watchlist(listings, hist), hx.day_results(obs, day), prices)


def _day_changes(spark, folder, day):
    listings, hist, obs = _watch_state(spark, folder, day)
    attached = hx.attach_observations(hx.watchlist(listings, hist), hx.day_results(obs, day), hx.fact_prices(listings, hist))
    changed, added = hx.apply_day(hx.latest_rows(hist), attached, day)
    return listings, hist, attached, changed, added


def deactivate_listings(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """Active rows closed as inactiv because the listing was found gone."""
    _, _, _, changed, _ = _day_changes(spark, folder, day)
    return changed.filter(F.col("status") == INACTIVE).select(*HISTORY_COLUMNS)


def record_price_changes(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """Active rows closed as modificat and the new activ rows at the observed price."""
    _, _, _, changed, added = _day_changes(spark, folder, day)
    closed = changed.filter(F.col("status") == CHANGED)
    return closed.select(*HISTORY_COLUMNS).unionByName(added.select(*HISTORY_COLUMNS))


def update_current_price(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """Fact price after the day: the observed price when one was read, else unchanged."""
    listings, hist, attached, _, _ = _day_changes(spark, folder, day)
    prices = hx.fact_prices(listings, hist)
    obs = attached.select("raw_id", "observed_price")
    return prices.join(obs, "raw_id", "left").select(
        "raw_id",
        F.when(F.col("observed_price").isNotNull() & (F.col("observed_price") != 0), F.col("observed_price"))
        .otherwise(F.col("fact_price"))
        .alias("price"),
        "landed_price",
    )


def reopen_missing_history(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """Activ rows reopened at the old price for live listings that lost theirs.

    The state keeps the seed row only of listings published on an odd day of the month,
    so the others have no history row to begin with.
    """
    landed = landed_rows(spark, folder, HISTORY_INPUTS).filter(F.col("seen_on") <= F.lit(hx.as_date(day)))
    listings = _listing_inputs(landed)
    seeds = listings.filter(F.dayofmonth("published_on") % 2 == 1).select(
        "raw_id", F.lit(1).alias("version"), "price", F.lit(ACTIVE).alias("status"),
        F.col("published_on").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
    )
    obs = _t(spark, folder, "observations")
    attached = hx.attach_observations(hx.watchlist(listings, seeds), hx.day_results(obs, day), hx.fact_prices(listings, seeds))
    changed, added = hx.apply_day(hx.latest_rows(seeds), attached, day)
    last = hx.latest_rows(seeds).select("raw_id", F.col("status").alias("_s"))
    reopened = added.join(last, "raw_id", "left").filter(F.col("_s").isNull() | (F.col("_s") != ACTIVE))
    reopened = reopened.join(attached.select("raw_id", "observed_price", "fact_price"), "raw_id").filter(
        (F.col("observed_price") == 0) | (F.col("observed_price") == F.col("fact_price"))
    )
    return reopened.select(*HISTORY_COLUMNS)


def refresh_prices_daily(spark: SparkSession, folder: str, day=DEFAULT_CHECK_DAY) -> DataFrame:
    """History after one day's results were applied to the stored history and prices of freshly loaded listings."""
    store = Store(spark, new_run_folder(spark, "refresh"))
    seen = _t(spark, folder, "listing_batches").filter(F.col("seen_on") <= F.lit(hx.as_date(day)))
    lx.land_into_store(store, seen, _t(spark, folder, "feeds"), counts=False)
    nx.normalize_store(store)
    rx.refresh_store(store, hx.day_results(_t(spark, folder, "observations"), day), day)
    return audit.store_history(store).select(*HISTORY_COLUMNS)


def stale_watchlist(spark: SparkSession, folder: str, day=DEFAULT_STALE_DAY) -> DataFrame:
    """Watched listings without a re-check in the fortnight before a day."""
    listings, hist, obs = _watch_state(spark, folder, day)
    d = hx.as_date(day)
    watched = hx.watchlist(listings, hist)
    seen = obs.filter(F.col("observed_on") <= F.lit(d)).groupBy("url").agg(F.max("observed_on").alias("last_observed_on"))
    out = watched.join(seen, "url", "left")
    recent = F.col("last_observed_on") >= F.lit(d - dt.timedelta(days=STALE_AFTER_DAYS))
    return out.filter(F.col("last_observed_on").isNull() | ~recent).select("raw_id", "url", "last_observed_on")


# -- reports -----------------------------------------------------------------------------------


def _valid_keyed_records(spark, folder) -> DataFrame:
    """Valid records (location and price rules), exact repeats once, keyed by fingerprint."""
    valid = lx.validation_reason(_records(spark, folder)).filter("valid")
    return valid.withColumn("raw_id", fingerprint_key())


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched 10th, 50th and 90th price percentiles per canonical county and transaction type."""
    rows = _valid_keyed_records(spark, folder).filter(F.col("transaction_type").isNotNull())
    rows = rows.withColumn("county", text.canonical_place("county"))
    return rpt.approx_quantiles(rows, ["county", "transaction_type"], "price", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact distinct records and sketched distinct fingerprints."""
    return rpt.distinct_per_day(_valid_keyed_records(spark, folder), "seen_on", "raw_id")


def cross_platform_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Flats advertised on more than one portal."""
    return rpt.cross_platform(_valid_keyed_records(spark, folder))


def image_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Image URLs attached to more than one landed listing."""
    images, _ = nx.split_images(normalized_batch(spark, folder))
    return rpt.shared_images(images)


def observation_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per check day: results, late arrivals, largest delay and unknown urls."""
    return rpt.lateness(_t(spark, folder, "observations"), _t(spark, folder, "listing_batches"))


def listing_view_from(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing with names, landed url/platform/rooms, last history state and ordered images."""
    last = hx.latest_rows(history).select("raw_id", F.col("price").alias("current_price"), F.col("status"))
    versions = history.groupBy("raw_id").agg(F.count("*").cast("int").alias("n_versions"))
    images, _ = nx.split_images(batch)
    ordered = images.groupBy("raw_id").agg(F.sort_array(F.collect_list(F.struct("position", "url"))).alias("_imgs"))
    out = batch.join(last, "raw_id", "left").join(versions, "raw_id", "left").join(ordered, "raw_id", "left")
    return out.select(
        "raw_id",
        F.col("county_name").alias("county"),
        F.col("locality_name").alias("locality"),
        F.col("property_class").alias("property_type"),
        "transaction_type",
        "build_period",
        "layout",
        F.coalesce("current_price", "price").alias("price"),
        "url",
        "platform",
        "rooms",
        "status",
        F.coalesce("n_versions", F.lit(0)).alias("n_versions"),
        F.coalesce(F.transform("_imgs", lambda s: s["url"]), F.array().cast("array<string>")).alias("images"),
        "area",
        "published_on",
    )


def listing_view(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with dimension names, source row, current history state and images."""
    return listing_view_from(*names_and_history(spark, folder, LANDING_COLUMNS)).drop("area", "published_on")


def _prices_per_sqm(spark, folder) -> DataFrame:
    """Current price per square metre of every listing with an area and a transaction type."""
    batch, history = names_and_history(spark, folder)
    last = hx.latest_rows(history).select("raw_id", F.col("price").alias("current_price"), "status")
    rows = batch.filter((F.col("area") > 0) & F.col("transaction_type").isNotNull()).join(last, "raw_id", "left")
    return rows.select(
        "raw_id", F.col("county_name").alias("county"), F.col("locality_name").alias("locality"),
        F.col("property_class").alias("property_type"), "transaction_type", "status", "published_on",
        (F.coalesce("current_price", "price").cast("double") / F.col("area")).alias("per_sqm"),
    )


def price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Where each active listing's price per square metre stands among comparable ones: bargain or overpriced."""
    rows = _prices_per_sqm(spark, folder).filter((F.col("status") == ACTIVE) & F.col("property_type").isNotNull())
    alike = ["county", "locality", "property_type", "transaction_type"]
    shares = rpt.share_below(rows, alike, "per_sqm")
    return rows.join(shares, [*alike, "per_sqm"]).select("raw_id", "per_sqm", F.col("n").alias("n_comparable"), F.col("share").alias("share_cheaper"))


def market_flow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many listings were on the market, came, left and changed price, per segment and month."""
    batch, history = names_and_history(spark, folder)
    return rpt.market_flow(batch.select("raw_id", F.col("county_name").alias("county"), "transaction_type", "published_on"), history)


def relisted_flats(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that were found gone and whose flat was advertised again later under a new url."""
    landed = landed_rows(spark, folder, HISTORY_INPUTS)
    history = hx.replay_history(_listing_inputs(landed), hx.daily_observations(_t(spark, folder, "observations")))
    gone = history.filter(F.col("status") == INACTIVE).select("raw_id", F.col("valid_to").alias("gone_on"))
    gone = gone.join(landed.select("raw_id", F.col("url").alias("old_url")), "raw_id")
    records = _t(spark, folder, "listing_batches").unionByName(_t(spark, folder, "repost_batches"), allowMissingColumns=True)
    valid = lx.landing_reason(records).filter("valid").select(fingerprint_key().alias("raw_id"), "url", "seen_on")
    return rpt.relisted(gone, valid)


def locality_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median current price per square metre by locality and transaction type."""
    med = rpt.exact_median(_prices_per_sqm(spark, folder), ["county", "locality", "transaction_type"], "per_sqm")
    return med.select("county", "locality", "transaction_type", "n", F.col("median").alias("median_per_sqm"))


def price_per_sqm_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median current price per square metre per county, publication month and transaction type."""
    rows = _prices_per_sqm(spark, folder).withColumn("month", F.date_format("published_on", "yyyy-MM"))
    med = rpt.exact_median(rows, ["county", "month", "transaction_type"], "per_sqm")
    return med.select("county", "month", "transaction_type", "n", F.col("median").alias("median_per_sqm"))


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per feed and per step of a full run, with price changes and deactivations."""
    batches, feeds = _t(spark, folder, "listing_batches"), _t(spark, folder, "feeds")
    per_feed = batches.groupBy("feed_id").agg(F.count("*").alias("n"))
    feed_rows = feeds.select("feed_id").join(per_feed, "feed_id", "left").select(
        F.lit("batch").alias("stage"), F.concat(F.lit("feed_"), F.col("feed_id").cast("string")).alias("metric"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    total = batches.agg(F.count("*").alias("n")).select(F.lit("batch").alias("stage"), F.lit("rows").alias("metric"), "n")
    checked = lx.validation_reason(_records(spark, folder))
    v = checked.agg(F.count(F.when(F.col("valid"), True)).alias("valid"), F.count(F.when(~F.col("valid"), True)).alias("invalid"))
    landed = landed_rows(spark, folder, []).agg(F.count("*").alias("inserted"))
    h = replay(spark, folder).agg(
        F.count(F.when(F.col("status") == CHANGED, True)).alias("changed"),
        F.count(F.when(F.col("status") == INACTIVE, True)).alias("deactivated"),
    )
    one = v.crossJoin(landed).crossJoin(h)
    steps = one.select(
        F.explode(
            F.array(
                F.struct(F.lit("validate").alias("stage"), F.lit("valid").alias("metric"), F.col("valid").cast("bigint").alias("n")),
                F.struct(F.lit("validate").alias("stage"), F.lit("invalid").alias("metric"), F.col("invalid").cast("bigint").alias("n")),
                F.struct(F.lit("land").alias("stage"), F.lit("inserted").alias("metric"), F.col("inserted").cast("bigint").alias("n")),
                F.struct(F.lit("land").alias("stage"), F.lit("duplicate").alias("metric"), (F.col("valid") - F.col("inserted")).cast("bigint").alias("n")),
                F.struct(F.lit("normalize").alias("stage"), F.lit("listings").alias("metric"), F.col("inserted").cast("bigint").alias("n")),
                F.struct(F.lit("refresh").alias("stage"), F.lit("changed").alias("metric"), F.col("changed").cast("bigint").alias("n")),
                F.struct(F.lit("refresh").alias("stage"), F.lit("deactivated").alias("metric"), F.col("deactivated").cast("bigint").alias("n")),
            )
        ).alias("m")
    ).select("m.*")
    return total.unionByName(feed_rows).unionByName(steps)


# -- audits ------------------------------------------------------------------------------------


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary, unique and foreign key audit of a store normalized from all landed rows."""
    store = normalize_store_from(spark, folder)
    return audit.check_keys(audit.store_tables(store))


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the removal requests to a normalized store; rows removed and left per table."""
    store = normalize_store_from(spark, folder)
    result = audit.apply_removals(store, _t(spark, folder, "removals"))
    # Listings left without their locality show up in the audit kept beside the tables.
    store.commit(replaces={"key_audit": audit.check_keys(audit.store_tables(store))})
    rows = [(t, removed, remaining) for t, (removed, remaining) in result.items()]
    return spark.createDataFrame(rows, "table_name string, removed bigint, remaining bigint")


def erase_requested_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the ads whose removal was requested from all tables, keep them out for good, and report what was found where.

    The cleaned raw tables are written to the store; the given folder is left as it is.
    """
    store, feeds = Store(spark, new_run_folder(spark, "erasure")), _t(spark, folder, "feeds")
    raw = {name: _t(spark, folder, name) for name in erasure.RAW_TABLES}
    erasure.build_listings(store, raw, feeds)
    erasure.erase_ads(store, raw, feeds, _t(spark, folder, "removals"))
    return store.table("erasures")


def merge_place_spellings(spark: SparkSession, folder: str, aliases: dict[str, str] = places.COUNTY_ALIASES) -> DataFrame:
    """Merge places stored under several spellings, so that every report by place counts each once."""
    store = normalize_store_from(spark, folder)
    places.merge_places(store, aliases)
    return places.merged_places(store)


# -- stored pages ------------------------------------------------------------------------------

PAGE_COLUMNS = ["snapshot_id", "feed_id", "kind", "url", "final_url", "fetch_error", "fetched_at"]


# What a page is tagged with from its feed.
PAGE_FEED_COLUMNS = ["platform", "feed_rank", "origin", "transaction_type", "property_type"]


def tagged_pages(snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """Stored pages tagged with their feed."""
    return snapshots.join(feeds.select("feed_id", *PAGE_FEED_COLUMNS), "feed_id", "left")


def _pages(spark, folder) -> DataFrame:
    return tagged_pages(_t(spark, folder, "page_snapshots"), _t(spark, folder, "feeds"))


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page with its feed's platform, rank and fixed types."""
    return _pages(spark, folder).select(
        *PAGE_COLUMNS, F.length("html").alias("html_chars"), "platform", "feed_rank", "transaction_type", "property_type"
    )


def _page_fields(pages, kind, platform=None, until=None) -> DataFrame:
    """Field texts of the tagged pages of one kind; only the chosen platform's pages, fetched by a day, are parsed."""
    pages = pages.filter((F.col("kind") == kind) & F.col("html").isNotNull())
    if platform:
        pages = pages.filter(F.col("platform") == platform)
    pages = pages.withColumn("fetched_on", F.to_date("fetched_at"))
    if until is not None:
        pages = pages.filter(F.col("fetched_on") <= F.lit(hx.as_date(until)))
    keep = ["feed_id", "kind", "url", "final_url", "fetch_error", "fetched_on", "platform", "origin", "transaction_type", "property_type"]
    return html.extract_page_fields(pages, keep)


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct absolute listing URLs linked from each feed's index pages."""
    f = _page_fields(_pages(spark, folder), "index")
    return f.select("feed_id", F.explode("links").alias("href"), "origin").select(
        "feed_id", F.concat("origin", "href").alias("url")
    ).distinct()


def select_fields(spark: SparkSession, folder: str, selectors: DataFrame | None = None) -> DataFrame:
    """Everything that the portals' selectors find on stored pages of all kinds, one row per (page, field, position)."""
    return sel.select_fields(_pages(spark, folder), selectors or sel.selector_table(spark))


def selector_coverage(spark: SparkSession, folder: str, selectors: DataFrame | None = None) -> DataFrame:
    """On how many detail pages of each month each watched selector still finds its field."""
    return sel.coverage(_pages(spark, folder).filter("kind = 'detail'"), selectors or sel.selector_table(spark, sel.WATCHED))


def detail_fields(pages: DataFrame, platform: str | None = None, until=None) -> DataFrame:
    """Fields of tagged detail pages shaped like extracted listing fields, keyed by snapshot_id."""
    f = _page_fields(pages, "detail", platform, until)
    return f.select(
        F.col("snapshot_id").alias("field_id"), "feed_id", "platform", "url", F.col("fetched_on").alias("scraped_on"),
        "crumbs", "attribute_lines", "rooms_line", "city_text", "county_text", "address", "area_texts", "detail_cells",
        "amenities", "description", "price_text", "image_srcs",
        F.col("platform").alias("feed_platform"), F.col("transaction_type").alias("feed_transaction_type"),
        F.col("property_type").alias("feed_property_type"), "parse_error",
    )


def page_records(spark: SparkSession, folder: str, platform: str | None = None, until=None) -> tuple[DataFrame, DataFrame]:
    """(listing records, quarantined pages) extracted from every stored detail page."""
    return split_records(detail_fields(_pages(spark, folder), platform, until))


def split_records(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listing records, quarantined pages) from the fields of detail pages."""
    good, bad = fx.records_from_fields(fields.filter(F.col("parse_error").isNull()), None)
    broken = fields.filter(F.col("parse_error").isNotNull()).select("field_id", "platform", "url", F.col("parse_error").alias("reason"))
    return good, bad.unionByName(broken)


def extract_olx(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records from stored OLX detail pages."""
    return page_records(spark, folder, fx.OLX)[0]


def extract_imobiliare(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records from stored imobiliare.ro detail pages."""
    return page_records(spark, folder, fx.IMOBILIARE)[0]


def extract_storia(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records from stored Storia detail pages."""
    return page_records(spark, folder, fx.STORIA)[0]


def labelled_values(spark: SparkSession, folder: str) -> DataFrame:
    """imobiliare.ro area, floor, year and rooms texts read through their labels."""
    f = _page_fields(_pages(spark, folder), "detail", fx.IMOBILIARE)

    def cell(prefix):
        return fx.value_after_colon(fx.labelled_cell(F.col("detail_cells"), prefix))

    return f.select(
        "snapshot_id", "url", F.get("area_texts", 0).alias("area_text"), cell("Etaj").alias("floor_text"),
        cell("An constr").alias("year_text"), cell("Nr. cam").alias("rooms_text"),
    )


def page_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Re-check results read from all stored revisit pages."""
    return revisit_results(_pages(spark, folder))


def revisit_results(pages: DataFrame) -> DataFrame:
    """Re-check results read from tagged revisit pages: NULL gone, 0 live without a readable price."""
    pages = pages.filter(F.col("kind") == "revisit").withColumn("fetched_on", F.to_date("fetched_at"))
    keep = ["url", "final_url", "fetch_error", "fetched_on", "platform"]
    f = html.extract_page_fields(pages, keep)
    p = F.col("platform")
    error = F.col("fetch_error").isNotNull() | F.col("parse_error").isNotNull()
    no_html = F.col("gone_marker").isNull() & p.isin(fx.OLX, fx.IMOBILIARE, fx.STORIA) & ~error
    gone = (
        (p.isNull() | ~p.isin(fx.OLX, fx.IMOBILIARE, fx.STORIA))
        | ((p == fx.OLX) & F.col("gone_marker"))
        | ((p == fx.STORIA) & F.col("gone_marker"))
        | ((p == fx.IMOBILIARE) & ~F.col("final_url").eqNullSafe(F.col("url")))
    )
    value = text.parse_price("status_price_text")
    price = F.when(error | no_html | gone, F.lit(None).cast("bigint")).when(value > 0, value).otherwise(F.lit(0).cast("bigint"))
    reason = F.when(error | no_html, "error").when(gone, "gone").when(value > 0, "price").otherwise("unread")
    return f.select(
        "snapshot_id", "url", "platform", F.col("fetched_on").alias("observed_on"), price.alias("price"), reason.alias("reason")
    )


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each revisited page classified as gone, live with a price, or live with an unread price."""
    return page_observations(spark, folder)
