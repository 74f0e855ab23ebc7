"""Merging counties and localities that are stored under several spellings.

Keys of places are hashes of their names, so a merged place has the key that its clean names give. Rows loaded later
reach it by cleaning their names the same way; the store remembers the county aliases for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.functions.keys import key64, natural_key
from imoflow.sources.store import Store

CAPITAL = "Bucuresti"
COUNTY_ALIASES = {"Municipiul Bucuresti": CAPITAL, "Bucuresti Ilfov": CAPITAL}


def _clean(name: str, prefix: str = "") -> Column:
    """The name without edge white space, edge commas and leading prefixes, each inner run of white space one space; NULL if nothing is left."""
    spaced = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.nullif(F.regexp_replace(spaced, rf"^(?:[ ,]{prefix})+|[ ,]+$", ""), F.lit(""))


def with_clean_places(rows: DataFrame, county: str, locality: str, aliases: dict[str, str]) -> DataFrame:
    """Rows with both canonical names replaced by their clean forms.

    A name of nothing but white space, commas and prefixes stays as it is. Aliases apply to clean county names.
    """
    known = F.coalesce(*[F.when(F.col("_county") == a, F.lit(b)) for a, b in aliases.items()], F.col("_county"))
    rows = rows.withColumn("_county", _clean(county, "|Judetul ")).withColumn("_locality", _clean(locality))
    rows = rows.withColumn(county, F.coalesce(known, county))
    sector = F.replace("_locality", F.lit("Sectorul "), F.lit("Sector "))
    in_capital = F.when(F.contains(sector, F.lit(CAPITAL)), sector).otherwise(F.concat(F.lit(f"{CAPITAL}, "), sector))
    clean = F.when(F.col(county) == CAPITAL, in_capital).otherwise(F.col("_locality"))
    return rows.withColumn(locality, F.coalesce(clean, locality)).drop("_county", "_locality")


def merge_places(store: Store, aliases: dict[str, str] = COUNTY_ALIASES) -> None:
    """Keep one county and one locality for each clean name and point the listings to them, all in one commit.

    The table ``place_moves`` says for every locality of before which one it is now. Merging again changes no place.
    """
    chained = set(aliases.values()) & {a for a, b in aliases.items() if a != b}
    if chained:
        raise ValueError(f"aliases must lead to final names, but these have aliases themselves: {sorted(chained)}")
    named = with_clean_places(store.table("localities").withColumnRenamed("locality_id", "old_id"), "county", "name", aliases)
    moves = named.select("old_id", "county", "name", key64(natural_key("county", "name")).alias("new_id"))
    counties = with_clean_places(store.table("counties").withColumn("_none", F.lit(None).cast("string")), "name", "_none", aliases)
    listings = store.table("listings")
    moved = moves.filter("old_id != new_id").select(F.col("old_id").alias("locality_id"), "new_id")
    store.commit(
        replaces={
            "counties": counties.select("name").distinct().withColumn("county_id", key64("name")),
            "localities": moves.select("county", "name").distinct().select("county", "name", key64("county").alias("county_id"), key64(natural_key("county", "name")).alias("locality_id")),
            "listings": listings.join(moved, "locality_id", "left").withColumn("locality_id", F.coalesce("new_id", "locality_id")).select(listings.columns),
            "place_moves": moves.select("old_id", "new_id"),
        },
        meta={"county_aliases": aliases},
    )


def merged_places(store: Store) -> DataFrame:
    """Each locality after a merge, with the localities that went into it and its listings."""
    merged = store.table("place_moves").groupBy(F.col("new_id").alias("locality_id")).agg(F.count("*").alias("n_merged"))
    listings = store.table("listings").groupBy("locality_id").agg(F.count("*").alias("n_listings"))
    out = store.table("localities").join(merged, "locality_id").join(listings, "locality_id", "left")
    return out.select("county", F.col("name").alias("locality"), "n_merged", F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))
