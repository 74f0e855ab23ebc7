"""Deterministic keys: the listing fingerprint and 60-bit surrogate keys.

Both are pure functions of column values, so reruns, split loads and retried tasks
produce the same keys without any sequence or driver-side counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from imoflow.functions.text import col_

# Attributes that identify a flat, in fingerprint order. Price, url, platform and dates are left out
# so that re-scrapes of the same flat on other days or portals merge into one landed row.
FINGERPRINT_COLUMNS = [
    "city",
    "county",
    "property_type",
    "area",
    "floor",
    "rooms",
    "build_period",
    "transaction_type",
]

# Separator between key parts (ASCII unit separator) and the marker written for NULL parts.
KEY_SEPARATOR = "\u001f"
NULL_MARKER = "~"


def fingerprint(columns=None) -> Column:
    """Lower-case hex SHA-256 of the attributes, lower-cased, NULL as '~', joined by U+001F.

    The NULL marker keeps ('a', NULL) and (NULL, 'a') apart, which plain ``concat_ws`` would not.
    """
    cols = columns or FINGERPRINT_COLUMNS
    parts = [F.coalesce(F.lower(col_(c).cast("string")), F.lit(NULL_MARKER)) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def natural_key(*parts) -> Column:
    """Natural key text of a composite key, parts joined by U+001F."""
    return F.concat_ws(KEY_SEPARATOR, *[col_(p) for p in parts])


def key64(natural) -> Column:
    """Non-negative 64-bit key: the first 15 hex digits of the SHA-256 of the natural key."""
    return F.conv(F.substring(F.sha2(col_(natural), 256), 1, 15), 16, 10).cast("bigint")
