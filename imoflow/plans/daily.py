"""Jobs that run once a day on what is new, each day in a commit of its own.

A run reads its day's rows and the tables that earlier runs left. It commits all it changes together with the day it
is for, so a stopped job resumes at the first unfinished day, and a day that is run again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.operators import landing as lx
from imoflow.operators import listing_state as ls
from imoflow.operators.erasure import without_erased
from imoflow.operators.refresh import state_history
from imoflow.session import new_run_folder
from imoflow.sources.store import Store
from imoflow.sources.tables import read_table


class DayFolders:
    """Rows in one folder for each day, so that a run reads its own day and nothing else."""

    def __init__(self, rows: DataFrame, day: Column, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        """``finish`` makes the rows to keep; it comes last, so that what it adds isn't moved between tasks."""
        # The hash splits a day that holds a large share of the rows.
        kept = finish(rows.filter(day.isNotNull()).repartitionByRange(day.cast("date"), F.xxhash64(*rows.columns)))
        self.spark, self.schema, self.root = rows.sparkSession, kept.schema, new_run_folder(rows.sparkSession, "days")
        kept.withColumn("_day", day.cast("date")).write.partitionBy("_day").parquet(self.root)
        stored = self.spark.read.schema("_day date").parquet(self.root)
        self.sizes = {str(day): n for day, n in stored.groupBy("_day").count().collect() if day}
        self.days = sorted(self.sizes)

    def read(self, after: str | None, upto: str) -> DataFrame:
        """Rows of the days after one (None: from the start) up to and including another."""
        paths = [f"{self.root}/_day={d}" for d in self._between(after, upto)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def count(self, after: str | None, upto: str) -> int:
        """Number of the rows that ``read`` returns."""
        return sum(self.sizes[d] for d in self._between(after, upto))

    def _between(self, after: str | None, upto: str) -> list[str]:
        return [d for d in self.days if (after is None or d > after) and d <= upto]


def run_days(store: Store, days: list[str], run: Callable[[str | None, str], None], stop_after: int | None = None) -> int:
    """Call ``run(day before, day)`` for each day not done yet; it must commit the day as ``done_through``."""
    done = store.meta.get("done_through")
    left = [d for d in days if done is None or d > done][:stop_after]
    for day in left:
        run(done, day)
        done = day
        store.tidy(unread=("raw_listings", "landing_rejects", "listing_images"))
    return len(left)


def land_day_by_day(store: Store, batches: DataFrame, feeds: DataFrame, stop_after: int | None = None) -> int:
    """Land the rows of each seen_on day, one run and one commit a day; returns the number of days run.

    A run inserts only fingerprints not landed yet. Rows that were delivered late, for days already run, land first.
    """
    seen = Deliveries(store, "raw_listings", batches, feeds, "seen_on", "struct(record.landing)")

    def run(before: str | None, day: str) -> None:
        new, bad = seen.new(before, day)
        store.commit(ls.landing_changes(new, bad), meta={"done_through": day})

    done = store.meta.get("done_through")
    if done is not None:
        run(None, done)
    return run_days(store, seen.days, run, stop_after)


def land_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Landing table built by one run for each day on which listings were seen."""
    store = Store(spark, new_run_folder(spark, "incremental"))
    land_day_by_day(store, read_table(spark, folder, "listing_batches"), read_table(spark, folder, "feeds"))
    return store.table("raw_listings").select("raw_id", "record_id", "price", "seen_on", "platform", "url")


class Deliveries:
    """What each day's deliveries bring to a store, in one folder a day: records ready to land, and rejected ones beside them.

    A fingerprint lands on the first day it was delivered, unless the stored ``table`` has it. This is found out for all days that
    are still to run at once, so a run neither moves its records again nor looks through all that landed before. ``record``
    names the parts of the records that the runs need.
    """

    def __init__(self, store: Store, table: str, batches: DataFrame, feeds: DataFrame, day: str, record: str = "record"):
        self.store = store
        good, bad = lx.keyed_valid_rows(batches, feeds)
        first = ls.first_delivered(good, day, store.forms(table) if store.has(table) else None)
        self.good = DayFolders(first, F.col(day), lambda rows: ls.with_record(rows).withColumn("record", F.expr(record)))
        self.bad = DayFolders(bad, F.col(day))
        # A day that brings nothing new is run all the same.
        self.days = sorted(str(r[0]) for r in batches.select(F.col(day).cast("date")).distinct().collect() if r[0])

    def new(self, after: str | None, upto: str) -> tuple[DataFrame, DataFrame]:
        """The records that some days land, and those they reject."""
        bad = self.bad.read(after, upto)
        if after is None and self.store.has("landing_rejects"):
            bad = lx.new_rejects(bad, self.store.table("landing_rejects"))
        return self.good.read(after, upto), bad


def run_daily_loop(store: Store, batches: DataFrame, feeds: DataFrame, observations: DataFrame, stop_after: int | None = None) -> int:
    """Refresh prices for every observation day in order, one run and one commit a day; returns the number of days run.

    Before a day's results apply, listings seen up to that day are landed and normalized. Listings and results that
    were delivered late, for days already run, come first: the history of the listings they touch is worked out again.
    Ads that were erased from the store stay out.
    """
    batches, observations = without_erased(store, batches, "listing_batches"), without_erased(store, observations, "observations")
    seen = Deliveries(store, "listings", batches, feeds, "seen_on")
    observed = DayFolders(ls.results_by_url(observations, F.col("observed_on")), F.col("key_0"))

    def run(before: str | None, day: str) -> None:
        new, bad = seen.new(before, day)
        results = observed.read(before, day)
        if before is None:  # late results of several days
            results = results.groupBy("url").agg(F.flatten(F.collect_list("new")).alias("new"))
        listings = ls.listings_to_check(store, new, results, observed.count(before, day))
        store.commit(ls.landing_changes(new, bad), meta={"done_through": day}, updates={"listings": ("raw_id", ls.replay_gathered(listings, results))})

    done = store.meta.get("done_through")
    if done is not None:
        run(None, done)
    return run_days(store, observed.days, run, stop_after)


def daily_refresh_loop(spark: SparkSession, folder: str) -> DataFrame:
    """History after running the daily refresh for every observation day in order."""
    store = Store(spark, new_run_folder(spark, "daily"))
    run_daily_loop(store, *(read_table(spark, folder, t) for t in ("listing_batches", "feeds", "observations")))
    return state_history(store.table("listings"))


def run_on_arrivals(store: Store, batches: DataFrame, feeds: DataFrame, observations: DataFrame, stop_after: int | None = None) -> int:
    """Run the whole job for every day on which listings or results arrived; returns the number of days run.

    A run knows only its day's arrivals and the stored tables. It lands and normalizes new listings, then applies the latest
    result of each url to the listings that have it, new ones included.
    """
    landed = Deliveries(store, "listings", batches, feeds, "landed_at")
    checked = DayFolders(ls.latest_by_url(observations, F.to_date("checked_at").alias("run_on")), F.col("run_on"))

    def run(before: str | None, day: str) -> None:
        new, bad = landed.new(before, day)
        results = checked.read(before, day)
        listings = ls.listings_to_check(store, new, results, checked.count(before, day))
        appends = ls.landing_changes(new, bad) | ls.names_and_images(store, new, landed.good.count(before, day))
        store.commit(appends, meta={"done_through": day}, updates={"listings": ("raw_id", ls.apply_latest(listings, results))})

    return run_days(store, sorted({*landed.days, *checked.days}), run, stop_after)


def daily_run_on_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with its landed and current price after the daily job ran on each day's arrivals."""
    store = Store(spark, new_run_folder(spark, "arrivals"))
    run_on_arrivals(store, *(read_table(spark, folder, t) for t in ("listing_batches", "feeds", "observations")))
    return store.table("listings").select("raw_id", "record_id", "landed_price", "price", ls.status().alias("status"), "checked_on")


def seed_listings(store: Store, batches: DataFrame, feeds: DataFrame) -> None:
    """Land and normalize everything delivered, each listing with its first version."""
    good, _ = ls.prepared_records(batches, feeds)
    past = "struct<versions:array<struct<price:bigint,valid_from:date>>,ended_on:date>"
    none = F.expr(f"cast(array() as array<struct<run_on:date,old:{past},new:{past}>>)")
    store.commit(updates={"listings": ("raw_id", ls.chosen_records(good, None).select("record.listing.*", none.alias("rewritten")))})


def correct_late_results(store: Store, observations: DataFrame, stop_after: int | None = None) -> int:
    """Bring the results of each day on which some were checked; log what they change about days before.

    The store holds ``listings``. A run keeps the past that it rewrites in the listings themselves, so it writes one table; after
    the runs the table ``corrections`` is made from them. Returns the number of days run.
    """
    checked = DayFolders(ls.results_by_url(observations, F.to_date("checked_at")), F.col("key_0"))

    def run(before: str | None, day: str) -> None:
        results = checked.read(before, day)
        after = ls.replay_stored(store, results, checked.count(before, day))
        store.commit(meta={"done_through": day}, updates={"listings": ("raw_id", ls.with_rewritten_past(after))})

    n = run_days(store, checked.days, run, stop_after)
    if n or not store.has("corrections"):
        store.commit(replaces={"corrections": ls.corrections(store.table("listings"))})
    return n


def late_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Which listings' past each day's results had to rewrite, with the first day and price that changed."""
    store = Store(spark, new_run_folder(spark, "corrections"))
    seed_listings(store, read_table(spark, folder, "listing_batches"), read_table(spark, folder, "feeds"))
    correct_late_results(store, read_table(spark, folder, "observations"))
    return store.table("corrections")


def listing_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """History read from a store of daily segments after folding them into one segment a table."""
    store = Store(spark, new_run_folder(spark, "folded"))
    run_daily_loop(store, *(read_table(spark, folder, t) for t in ("listing_batches", "feeds", "observations")))
    store.fold()
    return state_history(store.table("listings"))
