"""Cleaning rules for scraped listing text, as native Spark column expressions.

Every function takes and returns a ``Column`` so the rules run inside whole-stage
codegen next to the scan; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Romanian letters with diacritics (comma-below and cedilla forms) and their plain forms.
DIACRITICS = "ăâîșțşţĂÂÎȘȚŞŢ"
PLAIN_LETTERS = "aaiststAAISTST"

# Construction-period labels shared with the portals that publish a period instead of a year.
PERIOD_BEFORE_1977 = "Inainte de 1977"
PERIOD_1977_1990 = "1977 - 1990"
PERIOD_1990_2000 = "1990 - 2000"
PERIOD_AFTER_2000 = "Dupa 2000"

# Property classes, tested in this order against the lower-cased free-text type.
PROPERTY_CLASS_RULES = [
    (("apartament", "garsonier"), "Apartament"),
    (("cas", "vil", "duplex"), "Casa"),
    (("teren",), "Teren"),
    (("spații", "spati", "birou"), "Spatii comerciale"),
]
PROPERTY_CLASS_OTHER = "Altele"

# Layout names found in descriptions, tested in this order (the longer names first).
LAYOUT_RULES = [
    ("semidecomandat", "Semidecomandat"),
    ("nedecomandat", "Nedecomandat"),
    ("decomandat", "Decomandat"),
    ("circular", "Circular"),
]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_diacritics(c) -> Column:
    """Replace the fourteen Romanian letters with diacritics by their plain forms."""
    return F.translate(col_(c), DIACRITICS, PLAIN_LETTERS)


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim only strips spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True when the text is NULL or only Unicode white space."""
    c = col_(c)
    return c.isNull() | (trim_unicode(c) == F.lit(""))


def title_runs(c) -> Column:
    """Upper-case the first character of each maximal run of letters and digits, lower-case the rest.

    Unlike Spark's ``initcap``, a word also starts after '-', ',' or any other non-alphanumeric
    character, so 'bistrita-nasaud' becomes 'Bistrita-Nasaud'.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def canonical_place(c) -> Column:
    """One spelling per county or city name: folded, trimmed of spaces, title-cased per run."""
    return title_runs(F.trim(fold_diacritics(c)))


def clean_location_text(c) -> Column:
    """Fold, collapse white-space runs and strip edge white space and commas."""
    s = F.regexp_replace(fold_diacritics(c), r"(?U)\s+", " ")
    return F.regexp_replace(s, r"(?U)^[\s,]+|[\s,]+$", "")


def strip_county_prefix(c) -> Column:
    """Remove a leading 'Judetul ' (any case) from a county name."""
    return F.regexp_replace(col_(c), r"(?i)^judetul ", "")


def parse_price(c) -> Column:
    """Whole price from a displayed price text.

    The number starts at the first ASCII digit and runs over digits, dots and (no-break)
    spaces, which group thousands; a comma or any other character ends it.
    """
    digits = F.regexp_extract(col_(c), r"[0-9][0-9. \u00A0\u202F]*", 0)
    return _try_bigint(F.regexp_replace(digits, r"[. \u00A0\u202F]", ""))


def _try_bigint(c) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("bigint")).otherwise(c.try_cast("bigint"))


def _try_int(c) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("int")).otherwise(c.try_cast("int"))


def parse_area(c) -> Column:
    """Whole area from an area text: the first digit run, where '.ddd' groups thousands."""
    number = F.regexp_extract(col_(c), r"[0-9]+(?:\.[0-9]{3}(?![0-9]))*", 0)
    return _try_int(F.regexp_replace(number, r"\.", ""))


def digits_as_int_text(c) -> Column:
    """A digit string written as an integer in text form ('03' gives '3'); '' gives NULL."""
    c = col_(c)
    return F.when((c == F.lit("")) | c.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, r"^0+(?=[0-9])", "")
    )


def parse_floor(c) -> Column:
    """Demisol, Parter, Mansarda or a floor number, read from the text before any '/'."""
    head = F.lower(F.substring_index(col_(c), "/", 1))
    return (
        F.when(col_(c).isNull(), F.lit(None).cast("string"))
        .when(head.contains("demisol"), F.lit("Demisol"))
        .when(head.contains("parter"), F.lit("Parter"))
        .when(head.contains("mansard"), F.lit("Mansarda"))
        .otherwise(digits_as_int_text(F.regexp_extract(head, r"[0-9]+", 0)))
    )


def first_year(c) -> Column:
    """The first run of four consecutive ASCII digits as an integer, or NULL."""
    return _try_int(F.regexp_extract(col_(c), r"[0-9]{4}", 0))


def year_to_period(year) -> Column:
    """Construction-period label of a year."""
    y = col_(year)
    return (
        F.when(y.isNull(), F.lit(None).cast("string"))
        .when(y < 1977, F.lit(PERIOD_BEFORE_1977))
        .when(y <= 1989, F.lit(PERIOD_1977_1990))
        .when(y <= 2000, F.lit(PERIOD_1990_2000))
        .otherwise(F.lit(PERIOD_AFTER_2000))
    )


def detect_layout(c) -> Column:
    """Layout named in a text, matched case-insensitively in a fixed order."""
    low = F.lower(col_(c))
    out = F.when(low.isNull(), F.lit(None).cast("string"))
    for needle, label in LAYOUT_RULES:
        out = out.when(low.contains(needle), F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def classify_property(c) -> Column:
    """Property class of a free-text type: first substring rule that matches, else Altele."""
    low = F.lower(col_(c))
    out = F.when(low.isNull(), F.lit(None).cast("string"))
    for needles, label in PROPERTY_CLASS_RULES:
        cond = None
        for n in needles:
            cond = low.contains(n) if cond is None else (cond | low.contains(n))
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(PROPERTY_CLASS_OTHER))


def ground_floor_to_zero(c) -> Column:
    """'0' when the floor is exactly 'parter' in any case, otherwise unchanged."""
    return F.when(F.lower(col_(c)) == F.lit("parter"), F.lit("0")).otherwise(col_(c))
