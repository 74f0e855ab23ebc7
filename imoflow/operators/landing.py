"""Validation, fingerprinting and first-writer-wins landing of scraped listing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.functions.keys import fingerprint
from imoflow.functions.text import is_blank
from imoflow.operators.common import first_by
from imoflow.sources.schemas import LANDING_COLUMNS, LANDING_MAX_LENGTH, LANDING_NOT_NULL
from imoflow.sources.store import Store, rows_with_keys

REASON_NO_LOCATION = "no_location"
REASON_BAD_PRICE = "bad_price"


def distinct_records(batches: DataFrame) -> DataFrame:
    """Exact repeated deliveries (same record_id) once."""
    return batches.dropDuplicates(["record_id"])


def _reason_chain(with_lengths: bool):
    chain = F.when(is_blank("city") | is_blank("county"), F.lit(REASON_NO_LOCATION)).when(
        F.col("price").isNull() | (F.col("price") <= 0), F.lit(REASON_BAD_PRICE)
    )
    if with_lengths:
        for column, limit in LANDING_MAX_LENGTH.items():
            chain = chain.when(F.length(column) > limit, F.lit(f"too_long_{column}"))
    return chain.otherwise(F.lit(None).cast("string"))


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and ``valid`` by the location and price rules."""
    return df.withColumn("reason", _reason_chain(False)).withColumn("valid", F.col("reason").isNull())


def landing_reason(df: DataFrame) -> DataFrame:
    """Validation reason extended with the landing table's length limits."""
    return df.withColumn("reason", _reason_chain(True)).withColumn("valid", F.col("reason").isNull())


def with_violations(batches: DataFrame) -> DataFrame:
    """Add ``violations``: column_name and rule of every landing-table rule that the row breaks."""
    checks = []
    for column in LANDING_NOT_NULL:
        checks.append(F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("column_name"), F.lit("not_null").alias("rule"))))
    for column, limit in LANDING_MAX_LENGTH.items():
        checks.append(F.when(F.length(column) > limit, F.struct(F.lit(column).alias("column_name"), F.lit("max_length").alias("rule"))))
    return batches.withColumn("violations", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def schema_violations(checked: DataFrame) -> DataFrame:
    """One row per (record_id, column_name, rule) that a record breaks."""
    return (
        checked.select("record_id", F.explode("violations").alias("v"))
        .select("record_id", "v.column_name", "v.rule")
        .dropDuplicates(["record_id", "column_name", "rule"])
    )


def with_feed_rank(batches: DataFrame, feeds: DataFrame | None) -> DataFrame:
    """Tag each delivered row with the rank of its feed (lower wins a duplicate); without feeds, the rows have it already."""
    if feeds is None:
        return batches
    ranks = feeds.select("feed_id", "feed_rank")
    return batches.join(ranks, "feed_id", "left")


def keyed_valid_rows(batches: DataFrame, feeds: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(valid rows keyed by fingerprint with feed rank, rejected rows with their reason)."""
    checked = landing_reason(with_feed_rank(batches, feeds))
    good = checked.filter("valid").withColumn("raw_id", fingerprint())
    bad = checked.filter(~F.col("valid")).select("record_id", "feed_id", "platform", "url", "seen_on", "landed_at", "reason")
    return good, bad


def choose_landing_rows(keyed: DataFrame, columns: list[str] = LANDING_COLUMNS) -> DataFrame:
    """One row per fingerprint: earliest seen_on, then lowest feed rank, smallest url (NULL last), record_id.

    Only raw_id, packed into 32 bytes, and the named landing columns go through the shuffle and are returned.
    """
    value_cols = [c for c in columns if c not in ("raw_id", "processed")]
    chosen = first_by(
        keyed.withColumn("raw_id", F.unhex("raw_id")),
        ["raw_id"],
        ["seen_on", "feed_rank", F.col("url").isNull(), "url", "record_id"],
        value_cols,
    )
    return chosen.withColumns({"raw_id": F.lower(F.hex("raw_id")), "processed": F.lit(False)}).select(*[c for c in LANDING_COLUMNS if c == "raw_id" or c in columns])


def land_rows(batches: DataFrame, feeds: DataFrame, columns: list[str] = LANDING_COLUMNS) -> DataFrame:
    """The landing table, or some of its columns, that landing ``batches`` into an empty store would produce."""
    good, _ = keyed_valid_rows(batches, feeds)
    return choose_landing_rows(good, columns)


def new_landing_rows(candidates: DataFrame, landed: DataFrame) -> DataFrame:
    """Candidates whose fingerprint is not landed yet: existing rows never change."""
    return candidates.join(landed.select("raw_id"), "raw_id", "left_anti")


def new_rejects(rejects: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejected rows that are not kept yet."""
    return rejects.join(stored.select("record_id"), "record_id", "left_anti").select(rejects.columns)


# Arrival decides first in a stream; among records that arrived together the choice is that of ``choose_landing_rows``.
ARRIVAL_ORDER = ["landed_at", "seen_on", "feed_rank", "url is null", "url", "record_id"]
ORDER_COLUMNS = [c for c in ARRIVAL_ORDER if c != "url is null"]


# What a stored arrival holds beside its fingerprint.
ARRIVAL_COLUMNS = [c for c in LANDING_COLUMNS if c not in ("raw_id", "processed")] + ["landed_at", "feed_rank"]


def first_arrivals(keyed: DataFrame, columns: list[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """The record of each fingerprint that arrived first: raw_id and the named columns."""
    return first_by(keyed, ["raw_id"], [c if c in ORDER_COLUMNS else F.expr(c) for c in ARRIVAL_ORDER], columns)


def land_arrivals(store: Store, batch: DataFrame, feeds: DataFrame, meta: dict | None = None) -> None:
    """Append what a micro-batch brings to the table ``arrivals``; rejected rows are kept with their reason.

    A stored record is never changed. One is added only for a new fingerprint, or if files were read out of order and it
    arrived before the one stored; ``first_arrivals`` of the table gives the landing table either way.
    """
    good, bad = keyed_valid_rows(batch, feeds)
    new, order = first_arrivals(good), F.struct(*[F.expr(c) for c in ARRIVAL_ORDER])
    if store.has("arrivals"):
        # Only what is stored of the batch's own records is moved to meet them.
        n = batch.count()
        stored = rows_with_keys(store.table("arrivals").select("raw_id", *ORDER_COLUMNS), "raw_id", good, n)
        stored = stored.groupBy("raw_id").agg(F.min(order).alias("_first"))
        new = new.join(stored.hint("merge"), "raw_id", "left").filter(F.col("_first").isNull() | (order < F.col("_first"))).drop("_first")
        bad = new_rejects(bad, rows_with_keys(store.table("landing_rejects").select("record_id"), "record_id", bad, n).hint("merge"))
    store.commit(appends={"arrivals": new, "landing_rejects": bad}, meta=meta)


def land_into_store(store: Store, batches: DataFrame, feeds: DataFrame, meta: dict | None = None, counts: bool = True) -> dict:
    """Validate, key and append only unseen fingerprints to the store's landing table.

    Rejected rows go to ``landing_rejects`` with their reason. Returns the counts of valid,
    invalid, inserted and duplicate records (distinct record_id), kept apart on purpose:
    a duplicate is valid but not inserted.
    """
    good, bad = keyed_valid_rows(batches, feeds)
    chosen = choose_landing_rows(good)
    new_rows = new_landing_rows(chosen, store.table("raw_listings")) if store.has("raw_listings") else chosen
    if store.has("landing_rejects"):
        bad = new_rejects(bad, store.table("landing_rejects"))
    store.commit(appends={"raw_listings": new_rows, "landing_rejects": bad}, meta=meta)
    if not counts:
        return {}
    inserted = store.last_segment("raw_listings").count()
    totals = landing_reason(with_feed_rank(batches, feeds)).agg(
        F.countDistinct(F.when(F.col("valid"), F.col("record_id"))).alias("valid"),
        F.countDistinct(F.when(~F.col("valid"), F.col("record_id"))).alias("invalid"),
    ).first()
    result = {
        "valid": totals["valid"],
        "invalid": totals["invalid"],
        "inserted": inserted,
        "duplicate": totals["valid"] - inserted,
    }
    # Kept with the store so each landing's counts can be read back later.
    store.commit(meta={"last_landing_counts": result})
    return result
