"""Explicit schemas of the input tables and of the normalized store.

Inputs are always read with these schemas so that a changed or partial file fails
loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.BooleanType()
# Source timestamps carry no time zone (wall clock), so days never depend on the session time zone.
TS = T.TimestampNTZType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEEDS = _schema(
    ("feed_id", I), ("feed_rank", I), ("platform", S), ("origin", S), ("start_url", S),
    ("transaction_type", S), ("property_type", S),
)

LISTING_BATCHES = _schema(
    ("record_id", L), ("feed_id", I), ("platform", S), ("url", S), ("county", S), ("city", S),
    ("area", I), ("floor", S), ("build_period", S), ("build_year", S), ("layout", S), ("rooms", S),
    ("price", L), ("transaction_type", S), ("property_type", S), ("seen_on", D), ("image_urls", S),
    ("landed_at", TS),
)

PAGE_SNAPSHOTS = _schema(
    ("snapshot_id", L), ("feed_id", I), ("kind", S), ("url", S), ("final_url", S), ("html", S),
    ("fetch_error", S), ("fetched_at", TS),
)

LISTING_FIELDS = _schema(
    ("field_id", L), ("feed_id", I), ("platform", S), ("url", S), ("scraped_on", D), ("crumbs", ARR),
    ("attribute_lines", ARR), ("rooms_line", S), ("city_text", S), ("county_text", S), ("address", S),
    ("area_texts", ARR), ("detail_cells", ARR), ("amenities", ARR), ("description", S), ("price_text", S),
    ("image_srcs", ARR),
)

OBSERVATIONS = _schema(
    ("obs_id", L), ("url", S), ("observed_on", D), ("price", L), ("reason", S), ("checked_at", TS),
)

REPOST_BATCHES = _schema(
    ("repost_id", L), ("feed_id", I), ("platform", S), ("url", S), ("county", S), ("city", S), ("area", I), ("floor", S),
    ("build_period", S), ("rooms", S), ("transaction_type", S), ("property_type", S), ("price", L), ("seen_on", D),
    ("landed_at", TS),
)

REMOVALS = _schema(("removal_id", L), ("kind", S), ("url", S), ("county", S), ("requested_at", TS))

INPUTS = {
    "feeds": FEEDS,
    "listing_batches": LISTING_BATCHES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "listing_fields": LISTING_FIELDS,
    "observations": OBSERVATIONS,
    "removals": REMOVALS,
    "repost_batches": REPOST_BATCHES,
}

# The landing table: one row per fingerprint, written once and then only re-flagged.
LANDING_COLUMNS = [
    "raw_id", "record_id", "url", "county", "city", "area", "floor", "build_period", "build_year",
    "layout", "rooms", "price", "transaction_type", "property_type", "platform", "seen_on",
    "processed", "image_urls",
]

# Maximum text lengths of the landing table; longer values would not fit the store.
LANDING_MAX_LENGTH = {
    "url": 500,
    "image_urls": 4000,
    "transaction_type": 50,
    "property_type": 50,
    "platform": 50,
    "county": 255,
    "city": 255,
    "floor": 255,
    "build_period": 255,
    "build_year": 255,
    "layout": 255,
    "rooms": 255,
}
LANDING_NOT_NULL = ["county", "city", "price", "seen_on"]

# Longest image URL the image table holds.
IMAGE_URL_MAX_LENGTH = 1000

# History row statuses.
ACTIVE, CHANGED, INACTIVE = "activ", "modificat", "inactiv"

HISTORY_COLUMNS = ["raw_id", "version", "price", "status", "valid_from", "valid_to"]
