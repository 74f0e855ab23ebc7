"""Per-portal rules that turn extracted field texts into listing attributes.

Input rows carry the raw texts pulled out of a detail page (breadcrumbs, attribute lines,
address, area texts, detail cells, amenities, description, price text, image sources).
Every rule is a native array / string expression, so a whole batch of pages is cleaned in
one projection with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.functions.keys import fingerprint
from imoflow.functions.text import (
    clean_location_text,
    detect_layout,
    digits_as_int_text,
    first_year,
    fold_diacritics,
    parse_area,
    parse_floor,
    parse_price,
    strip_county_prefix,
    trim_unicode,
    year_to_period,
)

OLX, IMOBILIARE, STORIA = "OLX", "imobiliare.ro", "Storia"
CAPITAL = "Bucuresti"

# Image sources each portal's gallery accepts.
OLX_IMAGE_HOST = "apollo.olxcdn.com"
IMOBILIARE_IMAGE_PATTERN = r"roamcdn\.net.*gallery-main"

# OLX attribute labels (case-sensitive prefixes of the trimmed line).
OLX_AREA_LABEL = "Suprafata utila"
OLX_FLOOR_LABEL = "Etaj"
OLX_PERIOD_LABEL = "An constructie"
OLX_LAYOUT_LABEL = "Compartimentare"
OLX_ROOMS_LABEL = "Camere"

# Keywords that name a layout among imobiliare.ro amenities.
LAYOUT_KEYWORDS = r"decomandat|semidecomandat|nedecomandat|circular"



def _null_text() -> Column:
    return F.lit(None).cast("string")


def value_after_colon(line: Column) -> Column:
    """Text after the first colon, trimmed; NULL when the line has no colon."""
    return F.when(line.contains(":"), trim_unicode(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1)))


def last_of(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


# -- OLX --------------------------------------------------------------------------------------


def clean_location(city: Column, county: Column) -> tuple[Column, Column]:
    """Cleaned (city, county); both NULL when either is NULL or empty after cleaning."""
    c = clean_location_text(city)
    k = strip_county_prefix(clean_location_text(county))
    bad = c.isNull() | k.isNull() | (c == "") | (k == "")
    return F.when(bad, _null_text()).otherwise(c), F.when(bad, _null_text()).otherwise(k)


def classify_breadcrumbs(crumbs: Column) -> Column:
    """Struct (transaction_type, property_type, rooms) read from an OLX breadcrumb trail."""
    init = F.struct(_null_text().alias("transaction_type"), _null_text().alias("property_type"), _null_text().alias("rooms"))

    def step(acc, x):
        c = F.lower(trim_unicode(x))
        tt = (
            F.when(c.contains("vanzare"), F.lit("vanzare"))
            .when(c.contains("inchiriere") | c.contains("inchiriat"), F.lit("inchiriere"))
            .otherwise(acc["transaction_type"])
        )
        pt = (
            F.when(c.contains("apartamente"), F.lit("Apartament"))
            .when(c.contains("case"), F.lit("Casa"))
            .when(c.contains("terenuri"), F.lit("Teren"))
            .otherwise(acc["property_type"])
        )
        rooms = F.when(pt == "Apartament", F.regexp_replace(c, "[^0-9]", "")).otherwise(acc["rooms"])
        return F.struct(tt.alias("transaction_type"), pt.alias("property_type"), rooms.alias("rooms"))

    return F.aggregate(F.coalesce(crumbs, F.array().cast("array<string>")), init, step)


def _last_labelled(lines: Column, label: str) -> Column:
    return last_of(F.filter(lines, lambda l: l.startswith(label)))


def olx_area_unreadable(lines: Column) -> Column:
    """True when an area line has no colon or no ASCII digit after its first colon."""
    area_lines = F.filter(F.transform(F.coalesce(lines, F.array().cast("array<string>")), trim_unicode), lambda l: l.startswith(OLX_AREA_LABEL))
    return F.exists(area_lines, lambda l: ~l.contains(":") | ~F.regexp_extract(l, r"(?s)^[^:]*:(.*)$", 1).rlike("[0-9]"))


def pivot_attributes(lines: Column, rooms_line: Column, property_type: Column) -> Column:
    """Struct (area, floor, build_period, layout, rooms) from OLX 'Label: value' lines."""
    trimmed = F.transform(F.coalesce(lines, F.array().cast("array<string>")), trim_unicode)
    area_value = value_after_colon(_last_labelled(trimmed, OLX_AREA_LABEL))
    area = F.regexp_replace(area_value, "[^0-9]", "").try_cast("int")
    rooms_attr = F.when(property_type == "Casa", value_after_colon(_last_labelled(trimmed, OLX_ROOMS_LABEL)))
    rl = trim_unicode(rooms_line)
    rooms = F.when(rl.startswith(OLX_ROOMS_LABEL), value_after_colon(rl)).otherwise(rooms_attr)
    return F.struct(
        F.when(area_value == "", F.lit(None).cast("int")).otherwise(area).alias("area"),
        value_after_colon(_last_labelled(trimmed, OLX_FLOOR_LABEL)).alias("floor"),
        value_after_colon(_last_labelled(trimmed, OLX_PERIOD_LABEL)).alias("build_period"),
        value_after_colon(_last_labelled(trimmed, OLX_LAYOUT_LABEL)).alias("layout"),
        rooms.alias("rooms"),
    )


# -- imobiliare.ro -----------------------------------------------------------------------------


def nonblank_crumbs(crumbs: Column) -> Column:
    return F.filter(F.transform(F.coalesce(crumbs, F.array().cast("array<string>")), trim_unicode), lambda x: x != "")


def breadcrumb_location(crumbs: Column) -> Column:
    """Struct (property_type, county, city, n_crumbs) by position among non-empty crumbs."""
    kept = nonblank_crumbs(crumbs)
    n = F.size(kept)
    enough = n >= 4
    return F.struct(
        F.when(enough, F.get(kept, 1)).alias("property_type"),
        F.when(enough, F.get(kept, 2)).alias("county"),
        F.when(enough, F.get(kept, 3)).alias("city"),
        n.alias("n_crumbs"),
    )


def breadcrumbs_fail(crumbs: Column) -> Column:
    n = F.size(nonblank_crumbs(crumbs))
    return (n == 2) | (n == 3)


def first_keyword_item(items: Column) -> Column:
    """First trimmed item naming a layout, original case kept."""
    trimmed = F.transform(F.coalesce(items, F.array().cast("array<string>")), trim_unicode)
    return F.get(F.filter(trimmed, lambda x: F.lower(x).rlike(LAYOUT_KEYWORDS)), 0)


def labelled_cell(cells: Column, label_prefix: str) -> Column:
    """The last cell whose label starts with the prefix, ignoring case."""
    low = label_prefix.lower()
    return last_of(F.filter(F.coalesce(cells, F.array().cast("array<string>")), lambda c: F.lower(trim_unicode(c)).startswith(low)))


def integer_text_or_verbatim(v: Column) -> Column:
    """The value as an integer in text form if it is one, otherwise verbatim."""
    as_int = F.regexp_replace(v, r"^\+", "").try_cast("bigint")
    return F.when(v.rlike(r"^[+-]?[0-9]+$") & as_int.isNotNull(), as_int.cast("string")).otherwise(v)


def extract_numbers(cells: Column) -> Column:
    """Struct (build_year, rooms) from imobiliare.ro labelled cells."""
    year_value = value_after_colon(labelled_cell(cells, "An constr"))
    rooms_value = value_after_colon(labelled_cell(cells, "Nr. cam"))
    return F.struct(first_year(year_value).alias("build_year"), integer_text_or_verbatim(rooms_value).alias("rooms"))


def imobiliare_floor(cells: Column) -> Column:
    return parse_floor(value_after_colon(labelled_cell(cells, "Etaj")))


# -- Storia ------------------------------------------------------------------------------------


def split_address(address: Column) -> Column:
    """Struct (parts, city, county) from a comma-separated address, county last."""
    parts = F.transform(F.split(fold_diacritics(address), ",", -1), trim_unicode)
    n = F.size(parts)
    return F.struct(
        parts.alias("parts"),
        F.when(n >= 2, F.element_at(parts, -2)).otherwise(F.get(parts, 0)).alias("city"),
        last_of(parts).alias("county"),
    )


def first_valid_area(texts: Column) -> Column:
    """Area from the first area text that parses to a non-zero number, else the last tried."""
    candidates = F.filter(F.coalesce(texts, F.array().cast("array<string>")), lambda t: t.contains("m²") | t.contains("Suprafata"))
    values = F.transform(candidates, lambda t: parse_area(t))
    good = F.get(F.filter(values, lambda v: v.isNotNull() & (v != 0)), 0)
    return F.when(F.size(candidates) == 0, F.lit(None).cast("int")).otherwise(F.coalesce(good, last_of(values)))


def dispatch_details(cells: Column) -> Column:
    """Struct (floor, build_year, build_period, rooms) routed from Storia detail cells."""
    init = F.struct(_null_text().alias("floor"), _null_text().alias("build_year"), _null_text().alias("build_period"), _null_text().alias("rooms"))

    def step(acc, x):
        c = F.lower(x)
        is_floor = c.contains("etaj") | c.contains("parter") | c.contains("demisol")
        is_year = ~is_floor & (c.contains("anul construc") | c.contains("an construc"))
        is_rooms = ~is_floor & ~is_year & c.contains("camere")
        year = F.regexp_extract(c, "[0-9]{4}", 0)
        has_year = is_year & (year != "")
        digits = F.regexp_extract(c, "[0-9]+", 0)
        has_rooms = is_rooms & (digits != "")
        return F.struct(
            F.when(is_floor, parse_floor(c)).otherwise(acc["floor"]).alias("floor"),
            F.when(has_year, year).otherwise(acc["build_year"]).alias("build_year"),
            F.when(has_year, year_to_period(year.cast("int"))).otherwise(acc["build_period"]).alias("build_period"),
            F.when(has_rooms, digits_as_int_text(digits)).otherwise(acc["rooms"]).alias("rooms"),
        )

    return F.aggregate(F.coalesce(cells, F.array().cast("array<string>")), init, step)


# -- all portals -------------------------------------------------------------------------------


def capital_city(platform: Column, county: Column, city: Column, parts: Column) -> Column:
    """City rewritten in the portal's style when the county is the capital."""
    sector = F.get(F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda p: p.contains("Sector")), 0)
    imob = F.when(city.contains(CAPITAL), city).otherwise(F.concat(F.lit(CAPITAL + ", "), city))
    storia = F.when(sector.isNotNull(), F.concat(F.lit(CAPITAL + ", "), sector)).otherwise(F.lit(CAPITAL))
    return (
        F.when(county != CAPITAL, city)
        .when(platform == IMOBILIARE, imob)
        .when(platform == STORIA, storia)
        .otherwise(city)
    )


def collect_images(platform: Column, srcs: Column) -> Column:
    """Accepted gallery sources, first occurrence kept, joined with ';' ('' when none)."""
    def accepted(s):
        olx_like = (platform == OLX) | (platform == STORIA)
        rule = F.when(olx_like, s.contains(OLX_IMAGE_HOST)).when(platform == IMOBILIARE, s.rlike(IMOBILIARE_IMAGE_PATTERN)).otherwise(F.lit(False))
        return s.isNotNull() & (s != "") & rule

    kept = F.array_distinct(F.filter(F.coalesce(srcs, F.array().cast("array<string>")), accepted))
    return F.array_join(kept, ";")


def portal_location(df: DataFrame) -> DataFrame:
    """Add per-portal (county, city, parts) before cleaning."""
    bc = breadcrumb_location(F.col("crumbs"))
    sa = split_address(F.col("address"))
    p = F.col("platform")
    return (
        df.withColumn("_bc", bc)
        .withColumn("_sa", sa)
        .withColumn("raw_city", F.when(p == OLX, F.col("city_text")).when(p == IMOBILIARE, F.col("_bc.city")).when(p == STORIA, F.col("_sa.city")))
        .withColumn("raw_county", F.when(p == OLX, F.col("county_text")).when(p == IMOBILIARE, F.col("_bc.county")).when(p == STORIA, F.col("_sa.county")))
    )


def quarantine_reason(df: DataFrame) -> Column:
    """First reason a record fails its portal's extraction, else NULL."""
    p = F.col("platform")
    olx_location = is_blank_text(F.col("city_text")) | is_blank_text(F.col("county_text"))
    return (
        F.when((p == OLX) & olx_location, F.lit("location"))
        .when((p == OLX) & olx_area_unreadable(F.col("attribute_lines")), F.lit("area"))
        .when((p == IMOBILIARE) & breadcrumbs_fail(F.col("crumbs")), F.lit("breadcrumbs"))
        .otherwise(_null_text())
    )


def is_blank_text(c: Column) -> Column:
    return c.isNull() | (trim_unicode(c) == "")


RECORD_COLUMNS = [
    "field_id", "feed_id", "raw_id", "url", "county", "city", "area", "floor", "build_period", "build_year", "layout",
    "rooms", "price", "transaction_type", "property_type", "platform", "seen_on", "processed", "image_urls",
]


def records_from_fields(fields: DataFrame, feeds: DataFrame, run_date=None) -> tuple[DataFrame, DataFrame]:
    """(listing records, quarantined rows) for all three portals in one projection.

    ``fields`` must carry the feed's platform, transaction_type and property_type as
    feed_platform, feed_transaction_type and feed_property_type.
    """
    df = portal_location(fields).withColumn("reason", quarantine_reason(fields))
    p = F.col("platform")
    city, county = clean_location(F.col("raw_city"), F.col("raw_county"))
    df = df.withColumn("county", county).withColumn("city", capital_city(p, county, city, F.col("_sa.parts")))
    crumbs = classify_breadcrumbs(F.col("crumbs"))
    df = df.withColumn("_cb", crumbs)
    df = df.withColumn("_pv", pivot_attributes(F.col("attribute_lines"), F.col("rooms_line"), F.col("_cb.property_type")))
    df = df.withColumn("_en", extract_numbers(F.col("detail_cells")))
    df = df.withColumn("_dd", dispatch_details(F.col("detail_cells")))
    seen_on = F.lit(run_date).cast("date") if run_date is not None else F.col("scraped_on")
    imob_year = F.col("_en.build_year")
    out = df.select(
        "field_id",
        "feed_id",
        "url",
        "county",
        "city",
        F.when(p == OLX, F.col("_pv.area"))
        .when(p == IMOBILIARE, parse_area(F.get(F.col("area_texts"), 0)))
        .when(p == STORIA, first_valid_area(F.col("area_texts")))
        .alias("area"),
        F.when(p == OLX, F.col("_pv.floor"))
        .when(p == IMOBILIARE, imobiliare_floor(F.col("detail_cells")))
        .when(p == STORIA, F.col("_dd.floor"))
        .alias("floor"),
        F.when(p == OLX, F.col("_pv.build_period"))
        .when(p == IMOBILIARE, year_to_period(imob_year))
        .when(p == STORIA, F.col("_dd.build_period"))
        .alias("build_period"),
        F.when(p == IMOBILIARE, imob_year.cast("string")).when(p == STORIA, F.col("_dd.build_year")).alias("build_year"),
        F.when(p == OLX, F.col("_pv.layout"))
        .when(p == IMOBILIARE, first_keyword_item(F.col("amenities")))
        .when(p == STORIA, detect_layout(F.col("description")))
        .alias("layout"),
        F.when(p == OLX, F.col("_pv.rooms"))
        .when(p == IMOBILIARE, F.col("_en.rooms"))
        .when(p == STORIA, F.col("_dd.rooms"))
        .alias("rooms"),
        parse_price(F.col("price_text")).alias("price"),
        F.coalesce(F.col("feed_transaction_type"), F.when(p == OLX, F.col("_cb.transaction_type"))).alias("transaction_type"),
        F.coalesce(
            F.col("feed_property_type"),
            F.when(p == OLX, F.col("_cb.property_type")).when(p == IMOBILIARE, F.col("_bc.property_type")),
        ).alias("property_type"),
        F.coalesce(F.col("feed_platform"), p).alias("platform"),
        seen_on.alias("seen_on"),
        F.lit(False).alias("processed"),
        collect_images(p, F.col("image_srcs")).alias("image_urls"),
        "reason",
    )
    good = out.filter(F.col("reason").isNull()).withColumn("raw_id", fingerprint()).select(*RECORD_COLUMNS)
    bad = out.filter(F.col("reason").isNotNull()).select("field_id", "platform", "url", "reason")
    return good, bad
