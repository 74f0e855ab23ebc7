"""Runs over everything stored so far: page ingestion, and the full run for one date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.operators import history as hx
from imoflow.operators import landing as lx
from imoflow.operators import normalize as nx
from imoflow.operators import refresh as rx
from imoflow.operators.audit import store_history
from imoflow.plans import jobs
from imoflow.session import new_run_folder
from imoflow.sources.schemas import HISTORY_COLUMNS
from imoflow.sources.store import Store
from imoflow.sources.tables import read_table


def ingest_pages_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landing table built from the stored pages of all feeds; pages that fail are kept with their reason."""
    store = Store(spark, new_run_folder(spark, "pages"))
    good, bad = jobs.page_records(spark, folder)
    lx.land_into_store(store, jobs.keep_extracted(store, good, bad), read_table(spark, folder, "feeds"), counts=False)
    return store.table("raw_listings")


def run_once(store: Store, spark: SparkSession, folder: str, run_date) -> dict:
    """Land and normalize what was fetched or delivered by ``run_date``, then apply that day's re-checks.

    A revisited page decides over a delivered result for the same url. Returns the refresh's counts.
    """
    day = hx.as_date(run_date)
    good, bad = jobs.page_records(spark, folder, until=day)
    delivered = read_table(spark, folder, "listing_batches").filter(F.col("seen_on") <= F.lit(day))
    feeds = read_table(spark, folder, "feeds")
    lx.land_into_store(store, delivered.unionByName(jobs.keep_extracted(store, good, bad)), feeds, counts=False)
    nx.normalize_store(store)
    pages = jobs.page_observations(spark, folder).filter(F.col("observed_on") == F.lit(day))
    pages = pages.groupBy("url").agg(F.max_by("price", "snapshot_id").alias("observed_price"))
    others = hx.day_results(read_table(spark, folder, "observations"), day).join(pages, "url", "left_anti")
    return rx.refresh_store(store, pages.unionByName(others), day)


def full_run(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """History after one full run for a date (by default the last day with revisited pages)."""
    if run_date is None:
        pages = read_table(spark, folder, "page_snapshots").filter(F.col("kind") == "revisit")
        run_date = pages.agg(F.max(F.to_date("fetched_at"))).first()[0]
    store = Store(spark, new_run_folder(spark, "full"))
    run_once(store, spark, folder, run_date)
    return store_history(store).select(*HISTORY_COLUMNS)
