"""One register of everything rejected between fetching a page and landing a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["source", "source_id", "url", "reason", "rejected_on"]


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Detail pages that could not be fetched."""
    failed = pages.filter("kind = 'detail' and (fetch_error is not null or html is null)")
    return failed.select(F.lit("page_snapshots").alias("source"), F.col("snapshot_id").alias("source_id"), "url", F.lit("fetch").alias("reason"), F.to_date("fetched_at").alias("rejected_on"))


def with_recovery(rejects: DataFrame, valid: DataFrame) -> DataFrame:
    """Add ``recovered_on``: the first day, from the reject's on, on which its url had a valid record; NULL if none.

    ``valid``: url and seen_on. A url's days are gathered once each, so their number is bounded by the calendar; rejects without a
    url get a key each, or they would all meet in one task.
    """
    days = valid.filter("url is not null").select("url", "seen_on").distinct()
    days = days.groupBy(F.col("url").alias("_url")).agg(F.sort_array(F.collect_list("seen_on")).alias("days"))
    key = F.coalesce("url", F.concat(F.lit("no url: "), "source", F.col("source_id").cast("string")))
    recovered = F.get(F.filter("days", lambda d: d >= F.col("rejected_on")), 0)
    return rejects.join(days, key == F.col("_url"), "left").select(*rejects.columns, recovered.alias("recovered_on"))
