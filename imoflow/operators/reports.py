"""Market reports over listings, their history and re-check results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imoflow.session import new_run_folder
from imoflow.sources.schemas import INACTIVE

# Relative accuracy parameter of the percentile sketch (rank error about 1/ACCURACY of n).
PERCENTILE_ACCURACY = 10_000
# Log2 of the registers of the distinct-count sketch: a standard error of about 0.8%.
DISTINCT_LOG_REGISTERS = 14


def exact_median(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle values.

    Works without gathering a group in one task: rows are range-partitioned on
    (keys, value), so a group holding a large share of the rows is spread over many
    partitions. Each partition numbers its rows per group, a small table of per-partition
    counts gives each chunk its offset, and only the one or two middle rows per group are kept.
    The partitioned rows are written to the shared work folder first, so both branches read the
    same partitions.
    """
    data = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = data.repartitionByRange(n, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    written = new_run_folder(df.sparkSession, "median")
    ranged.write.parquet(written)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(written)
    chunk = Window.partitionBy("_pid", *keys).orderBy("_v")
    local = ranged.withColumn("_rn", F.row_number().over(chunk))
    sizes = ranged.groupBy("_pid", *keys).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    ranked = local.join(offsets, ["_pid", *keys]).withColumn("_rank", F.col("_off") + F.col("_rn"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*keys).agg(F.first("_n").alias("n"), F.avg(F.col("_v").cast("double")).alias("median"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact count and sketched quantiles per group; every quantile is a value of the group."""
    q = F.percentile_approx(value, probs, PERCENTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def distinct_per_day(df: DataFrame, day: str, approx_col: str) -> DataFrame:
    """Number of rows and a sketched distinct count of one column, per day.

    The sketch is merged map-side, so no day shuffles its distinct values; it holds a few values
    exactly, so small days are as right as large ones.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(approx_col, DISTINCT_LOG_REGISTERS))
    return df.groupBy(day).agg(F.count("*").alias("n_rows"), sketch.alias("approx_flats"))


def cross_platform(keyed: DataFrame) -> DataFrame:
    """Fingerprints seen on two or more portals (platform sets are tiny, so collecting them is bounded)."""
    g = keyed.groupBy("raw_id").agg(
        F.sort_array(F.collect_set("platform")).alias("platforms"),
        F.countDistinct("record_id").alias("n_rows"),
        F.min("seen_on").alias("first_seen"),
    )
    return g.filter(F.size("platforms") >= 2)


def shared_images(images: DataFrame) -> DataFrame:
    """Image URLs attached to two or more listings (exact comparison)."""
    pairs = images.filter(F.col("url") != "").select("url", "raw_id").distinct()
    return pairs.groupBy("url").agg(F.count("*").alias("n_listings")).filter(F.col("n_listings") >= 2)


def lateness(observations: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Per check day: results, late results, largest delay and results for unknown urls."""
    obs = observations.dropDuplicates(["obs_id"])
    known = known_urls.select("url").filter(F.col("url").isNotNull()).distinct().withColumn("_known", F.lit(True))
    j = obs.join(known, "url", "left")
    delay = F.datediff(F.to_date("checked_at"), F.col("observed_on"))
    return j.groupBy("observed_on").agg(
        F.count("*").alias("n"),
        F.count(F.when(delay > 0, True)).alias("n_late"),
        F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("_known").isNull(), True)).alias("n_unknown_url"),
    )


def share_below(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each group's distinct values with n, the group's rows, and share, the part of them with a lower value.

    Equal values are counted before any row is sorted, and values are ranked within narrow bands of a group
    and then offset by the lower bands, so a hot group spreads over many tasks.
    """
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("_c")).withColumn("_band", F.floor(F.log2(value) * 32))
    lower = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("_lower", F.coalesce(F.sum("_c").over(lower), F.lit(0)))
    bands = counted.groupBy(*keys, "_band").agg(F.sum("_c").alias("_rows"))
    below = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        *keys, "_band", F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_below"), F.sum("_rows").over(Window.partitionBy(*keys)).alias("n")
    )
    share = (F.col("_below") + F.col("_lower")).cast("double") / F.col("n")
    return counted.join(bands, [*keys, "_band"]).select(*keys, value, "n", share.alias("share"))


def market_flow(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Stock of listings per county, transaction type and month: opening, new, gone, closing and repriced.

    ``listings``: raw_id, county, transaction_type, published_on. Every segment has a row for every month
    from the first publication to the last event, quiet months included.
    """
    segment, counts = ["county", "transaction_type"], ["n_new", "n_gone", "n_repriced"]
    event = F.when(F.col("status") == INACTIVE, "n_gone").otherwise("n_repriced")
    ends = history.filter(F.col("valid_to").isNotNull()).select("raw_id", F.col("valid_to").alias("day"), event.alias("event"))
    events = ends.join(listings.select("raw_id", *segment), "raw_id").drop("raw_id").unionByName(
        listings.filter(F.col("published_on").isNotNull()).select(*segment, F.col("published_on").alias("day"), F.lit("n_new").alias("event"))
    )
    flows = events.groupBy(*segment, F.trunc("day", "MM").alias("month")).agg(
        *[F.count(F.when(F.col("event") == c, True)).alias(c) for c in counts]
    )
    written = new_run_folder(flows.sparkSession, "flow")
    flows.write.parquet(written)
    flows = flows.sparkSession.read.schema(flows.schema).parquet(written)
    first, last = flows.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    quiet = flows.select(*segment).distinct().select(*segment, F.explode(months).alias("month"), *[F.lit(0).cast("bigint").alias(c) for c in counts])
    flows = flows.unionByName(quiet).groupBy(*segment, "month").agg(*[F.sum(c).alias(c) for c in counts])
    closing = F.sum(F.col("n_new") - F.col("n_gone")).over(Window.partitionBy(*segment).orderBy("month"))
    flows = flows.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("n_new") + F.col("n_gone"))
    return flows.select(*segment, "month", "opening", "n_new", "n_gone", "closing", "n_repriced")


def relisted(gone: DataFrame, records: DataFrame) -> DataFrame:
    """Gone listings (raw_id, old_url, gone_on) whose flat came back under a url not seen for it before.

    ``records``: raw_id, url and seen_on of every advertisement, reposts included.
    """
    firsts = records.filter(F.col("url").isNotNull()).groupBy("raw_id", "url").agg(F.min("seen_on").alias("day"))
    back = firsts.join(gone, "raw_id").filter(F.col("day") > F.col("gone_on"))
    back = back.groupBy("raw_id", "old_url", "gone_on").agg(F.min(F.struct("day", "url")).alias("b"))
    return back.select(
        "raw_id", "old_url", F.col("b.url").alias("new_url"), "gone_on", F.col("b.day").alias("back_on"), F.datediff("b.day", "gone_on").alias("gap_days")
    )
