"""Which landed fingerprints are one flat: those that were advertised under a common url, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.operators.common import last_by
from imoflow.session import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links, as (node, component): the smallest node it reaches.

    Alternates two rewirings that keep components whole: each node points its larger neighbours, then its
    smaller ones, to the smallest it knows. Every step is a partial aggregate and a join, so a node with
    very many links is split like any skewed key. Nodes without a link have no row.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("u", "v"))
        least = both.groupBy(F.col("v").alias("n")).agg(F.min("u").alias("m")).select("n", F.least("n", "m").alias("m"))
        larger = both.select(F.col("v").alias("n"), F.col("u").alias("w")).join(least, "n").where("w > n").select(F.col("w").alias("v"), F.col("m").alias("u")).distinct()
        least = larger.groupBy(F.col("v").alias("n")).agg(F.min("u").alias("m"))
        smaller = larger.withColumnRenamed("v", "n").join(least, "n").select(F.explode(F.array(F.struct(F.col("u").alias("v"), F.col("m").alias("u")), F.struct(F.col("n").alias("v"), F.col("m").alias("u")))).alias("e"))
        edges = saved(smaller.select("e.v", "e.u").where("v != u").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if now == state:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(edges.select("u", "u").distinct())
        state = now


def flats(records: DataFrame, summary: bool = True) -> DataFrame:
    """The flat of every fingerprint in records of raw_id, url and seen_on.

    Returns raw_id, flat_id (the smallest raw_id of the flat) and, with a ``summary``, n_urls and first_seen of the whole flat.
    A NULL url connects nothing.
    """
    pairs = saved(records.groupBy("raw_id", "url").agg(F.min("seen_on").alias("first_seen")), "advertised")
    # Each url ties its fingerprints to the smallest of them, so it gives as many links as it has fingerprints.
    urls = pairs.filter("url is not null").groupBy("url").agg(F.min("raw_id").alias("root"))
    found = saved(components(pairs.join(urls, "url").select("raw_id", "root"), "raw_id", "root"), "flats")

    def flat_of(df: DataFrame, column: str) -> DataFrame:
        return df.join(found.withColumnRenamed("node", column), column, "left").withColumn("flat_id", F.coalesce("component", column)).drop("component")

    if not summary:
        return flat_of(pairs.select("raw_id").distinct(), "raw_id").select("raw_id", "flat_id")
    members = flat_of(pairs.groupBy("raw_id").agg(F.min("first_seen").alias("first_seen")), "raw_id")
    n_urls = flat_of(urls, "root").groupBy("flat_id").agg(F.count("*").alias("n_urls"))
    whole = members.groupBy("flat_id").agg(F.min("first_seen").alias("first_seen")).join(n_urls, "flat_id", "left")
    return members.select("raw_id", "flat_id").join(whole, "flat_id").select("raw_id", "flat_id", F.coalesce("n_urls", F.lit(0)).alias("n_urls"), "first_seen")


def portal_price_gap(records: DataFrame, flat_ids: DataFrame) -> DataFrame:
    """Flats whose latest prices differ between portals, with the cheapest and the dearest, for each kind of transaction.

    ``records``: raw_id, platform, transaction_type, price, seen_on and landed_at; ``flat_ids``: raw_id and flat_id.
    """
    key, order = ["flat_id", "transaction_type"], [F.col("seen_on"), F.col("landed_at"), -F.col("price")]
    # Of each fingerprint's records only the latest can be its flat's latest, so the others needn't meet the flats.
    known = last_by(records.filter("transaction_type is not null"), ["raw_id", "transaction_type", "platform"], order, ["price", "seen_on", "landed_at"])
    latest = last_by(known.join(flat_ids.select("raw_id", "flat_id"), "raw_id"), [*key, "platform"], order, ["price", "seen_on"])
    low, high = F.min(F.struct("price", "platform", "seen_on")), F.min(F.struct(-F.col("price"), "platform", "seen_on", "price"))
    both = latest.groupBy(*key).agg(low.alias("low"), high.alias("high")).filter("low.price < high.price")
    side = lambda s: [F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("platform", "price", "seen_on")]
    gap = 100 * (F.col("high.price") - F.col("low.price")) / F.col("low.price")
    return both.select(*key, *side("low"), *side("high"), gap.alias("gap_pct"))
