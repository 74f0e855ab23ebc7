"""Price and availability history of listings as a type-2 slowly changing dimension.

Rows are ``(raw_id, version, price, status, valid_from, valid_to)`` with intervals read as
``[valid_from, valid_to)``. A listing's rows are versions 1..n in creation order; the last row
is either ``activ`` (open) or ``inactiv`` (terminal), earlier rows are ``modificat``.

Two ways to build it agree with each other:
  * ``replay_history`` computes, in one windowed pass, what applying every day in order leaves;
  * ``apply_day`` applies one day of re-check results to the current state (the daily job).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imoflow.operators.common import last_by
from imoflow.sources.schemas import ACTIVE, CHANGED, HISTORY_COLUMNS, INACTIVE


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def daily_observations(observations: DataFrame) -> DataFrame:
    """One result per (url, observed_on): the latest by checked_at, then obs_id.

    A partial aggregate, so repeated checks of one url are reduced before the shuffle.
    """
    return last_by(
        observations.filter(F.col("url").isNotNull()),
        ["url", "observed_on"],
        [F.col("checked_at"), F.col("obs_id")],
        ["price", "obs_id", "checked_at", "reason"],
    )


def replay_history(listings: DataFrame, daily: DataFrame) -> DataFrame:
    """History that daily refreshes over every observation day would leave.

    ``listings``: raw_id, url, published_on, price (the landed price).
    ``daily``: url, observed_on, price (one row per url and day).

    Per listing the seed row and its observations on or after publication are laid out by day:
    the first NULL day cuts the history (inactiv), zero prices are skipped, and a price that
    differs from the previous kept price opens a new version. Every window is partitioned by
    raw_id, whose rows are bounded by the number of observation days, so one exchange serves all.
    """
    # One pass over the listings: a left join to their url's daily results, emitting the seed row
    # and (when on or after publication) the observation row; a listing observed on k days emits
    # its seed k times, and the copies are dropped inside the same raw_id-partitioned stage.
    # Listings without a url get a key each, or they would all meet in one task.
    key = F.coalesce("url", F.concat(F.lit("no url: "), "raw_id"))
    j = listings.join(daily.select(F.col("url").alias("_url"), F.col("observed_on").alias("_d"), F.col("price").alias("_p")), key == F.col("_url"), "left")
    seed = F.struct(F.col("published_on").alias("day"), F.lit(0).alias("kind"), F.col("price").alias("p"))
    seen = F.when(
        F.col("_d").isNotNull() & (F.col("_d") >= F.col("published_on")),
        F.struct(F.col("_d").alias("day"), F.lit(1).alias("kind"), F.col("_p").alias("p")),
    )
    rows = j.select("raw_id", F.explode(F.filter(F.array(seed, seen), lambda x: x.isNotNull())).alias("r")).select("raw_id", "r.*")
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("raw_id").orderBy("kind", "day")))
    rows = rows.filter((F.col("kind") == 1) | (F.col("_copy") == 1)).drop("_copy")
    whole = Window.partitionBy("raw_id")
    ordered = Window.partitionBy("raw_id").orderBy("day", "kind")
    rows = rows.withColumn("cut_day", F.min(F.when((F.col("kind") == 1) & F.col("p").isNull(), F.col("day"))).over(whole))
    kept = rows.filter(
        (F.col("kind") == 0)
        | (F.col("p").isNotNull() & (F.col("p") != 0) & (F.col("cut_day").isNull() | (F.col("day") < F.col("cut_day"))))
    )
    kept = kept.withColumn("prev", F.lag("p").over(ordered))
    versions = kept.filter((F.col("kind") == 0) | (F.col("p") != F.col("prev")))
    versions = versions.withColumn("version", F.row_number().over(ordered)).withColumn(
        "next_from", F.lead("day").over(ordered)
    )
    return versions.select(
        "raw_id",
        F.col("version").cast("int").alias("version"),
        F.col("p").alias("price"),
        F.when(F.col("next_from").isNotNull(), F.lit(CHANGED))
        .when(F.col("cut_day").isNotNull(), F.lit(INACTIVE))
        .otherwise(F.lit(ACTIVE))
        .alias("status"),
        F.col("day").alias("valid_from"),
        F.coalesce(F.col("next_from"), F.col("cut_day")).alias("valid_to"),
    )


def latest_rows(history: DataFrame) -> DataFrame:
    """Each listing's last history row (highest version)."""
    cols = [c for c in history.columns if c not in ("raw_id",)]
    return last_by(history, ["raw_id"], [F.col("version")], cols)


def current_version(history: DataFrame) -> DataFrame:
    """Each listing's active row, the highest version among activ rows; none once inactiv."""
    active = history.filter(F.col("status") == ACTIVE)
    return last_by(active, ["raw_id"], [F.col("version")], ["version", "price", "valid_from"])


def state_as_of(history: DataFrame, t) -> DataFrame:
    """Price and status of each listing on day ``t``: the covering row, highest version.

    A modificat row covering ``t`` was the active row then, so its status reads activ.
    """
    t = F.lit(as_date(t))
    covering = history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    top = last_by(covering, ["raw_id"], [F.col("version")], ["version", "price", "status"])
    return top.select(
        "raw_id", "version", "price",
        F.when(F.col("status") == INACTIVE, F.lit(INACTIVE)).otherwise(F.lit(ACTIVE)).alias("status"),
    )


def watchlist(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Listings with a url whose history has no inactiv row (inactive is terminal)."""
    gone = history.filter(F.col("status") == INACTIVE).select("raw_id")
    return listings.filter(F.col("url").isNotNull()).join(gone, "raw_id", "left_anti").select("raw_id", "url")


def day_results(observations: DataFrame, day) -> DataFrame:
    """The result of each url on one day (latest by checked_at, then obs_id)."""
    d = as_date(day)
    return daily_observations(observations.filter(F.col("observed_on") == F.lit(d))).select(
        "url", F.col("price").alias("observed_price")
    )


def fact_prices(listings: DataFrame, history: DataFrame) -> DataFrame:
    """The listing fact's current price: its last history row's price, else the landed price."""
    last = latest_rows(history).select("raw_id", F.col("price").alias("_last"))
    return listings.join(last, "raw_id", "left").select(
        "raw_id", F.coalesce("_last", "price").alias("fact_price"), F.col("price").alias("landed_price")
    )


def attach_observations(watched: DataFrame, results: DataFrame, prices: DataFrame) -> DataFrame:
    """Each watched listing with its day's result (inner: unobserved is not the same as gone)."""
    return watched.join(results, "url").join(prices.select("raw_id", "fact_price"), "raw_id", "left").select(
        "raw_id", "url", "observed_price", "fact_price"
    )


def apply_day(last: DataFrame, attached: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """Apply one day's results to the listings' last history rows.

    ``last``: raw_id, version, price, status, valid_from, valid_to (listings with history).
    ``attached``: raw_id, observed_price, fact_price (observed watch-listed listings).
    Returns ``(changed, added)``: rewritten existing rows and new rows, both in history columns.

      observed NULL      : the activ row becomes inactiv, ending on the day; nothing is added
      observed 0         : with no activ row, an activ row at the fact price opens on the day
      differs from fact  : the activ row becomes modificat, ending on the day; activ row at the new price
      equals fact        : with no activ row, an activ row at the fact price opens on the day
    """
    d = F.lit(as_date(day))
    j = attached.join(last.select("raw_id", *[F.col(c).alias(f"l_{c}") for c in HISTORY_COLUMNS if c != "raw_id"]), "raw_id", "left")
    has_active = F.coalesce(F.col("l_status") == ACTIVE, F.lit(False))
    obs = F.col("observed_price")
    gone = obs.isNull()
    differs = obs.isNotNull() & (obs != 0) & (obs != F.col("fact_price"))
    reopen = obs.isNotNull() & ~differs & ~has_active
    changed = j.filter(has_active & (gone | differs)).select(
        "raw_id",
        F.col("l_version").alias("version"),
        F.col("l_price").alias("price"),
        F.when(gone, F.lit(INACTIVE)).otherwise(F.lit(CHANGED)).alias("status"),
        F.col("l_valid_from").alias("valid_from"),
        d.alias("valid_to"),
    )
    added = j.filter(differs | reopen).select(
        "raw_id",
        (F.coalesce(F.col("l_version"), F.lit(0)) + 1).cast("int").alias("version"),
        F.when(differs, obs).otherwise(F.col("fact_price")).alias("price"),
        F.lit(ACTIVE).alias("status"),
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return changed, added


def merge_day(history: DataFrame, changed: DataFrame, added: DataFrame) -> DataFrame:
    """History after a day: changed rows replace their originals, added rows are appended."""
    keep = history.join(changed.select("raw_id", "version"), ["raw_id", "version"], "left_anti")
    return keep.select(*HISTORY_COLUMNS).unionByName(changed.select(*HISTORY_COLUMNS)).unionByName(added.select(*HISTORY_COLUMNS))
