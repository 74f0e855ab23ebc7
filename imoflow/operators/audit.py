"""Key audits and cascading deletes over the normalized store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.functions.text import canonical_place
from imoflow.sources.store import Store

PRIMARY_KEYS = [
    ("raw_listings", ["raw_id"]),
    ("counties", ["county_id"]),
    ("localities", ["locality_id"]),
    ("property_types", ["property_type_id"]),
    ("transaction_types", ["transaction_type_id"]),
    ("build_periods", ["build_period_id"]),
    ("layouts", ["layout_id"]),
    ("listings", ["listing_id"]),
    ("listing_history", ["listing_id", "version"]),
    ("listing_images", ["listing_id", "position"]),
]
UNIQUE_NAMES = ["counties", "property_types", "transaction_types", "build_periods", "layouts"]
FOREIGN_KEYS = [
    # (child table, column, parent table, parent column)
    ("localities", "county_id", "counties", "county_id"),
    ("listings", "locality_id", "localities", "locality_id"),
    ("listings", "property_type_id", "property_types", "property_type_id"),
    ("listings", "transaction_type_id", "transaction_types", "transaction_type_id"),
    ("listings", "build_period_id", "build_periods", "build_period_id"),
    ("listings", "layout_id", "layouts", "layout_id"),
    ("listings", "raw_id", "raw_listings", "raw_id"),
    ("listing_history", "listing_id", "listings", "listing_id"),
    ("listing_images", "listing_id", "listings", "listing_id"),
]


def store_history(store: Store) -> DataFrame:
    """All history rows: closed rows plus each listing's latest row."""
    open_rows = store.table("history_open")
    if store.has("history_closed"):
        return store.table("history_closed").unionByName(open_rows)
    return open_rows


def store_tables(store: Store) -> dict[str, DataFrame]:
    names = ["raw_listings", "counties", "localities", "property_types", "transaction_types", "build_periods", "layouts", "listings", "listing_images"]
    out = {n: store.table(n) for n in names}
    out["listing_history"] = store_history(store)
    return out


def _key_uses() -> dict[str, dict]:
    """Each key of the store: its table and columns, and its uses as (table, constraint), the key's own check first."""
    keys = {f"{t}.{'+'.join(cols)}": {"table": t, "columns": cols, "uses": [(t, "pk")]} for t, cols in PRIMARY_KEYS}
    keys |= {f"{t}.name": {"table": t, "columns": ["name"], "uses": [(t, "unique_name")]} for t in UNIQUE_NAMES}
    for child, column, parent, parent_column in FOREIGN_KEYS:
        keys[f"{parent}.{parent_column}"]["uses"].append((child, f"fk_{column}"))
    return keys


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, constraint_name) with the number of offending rows.

    A key's own rows are bad if NULL or shared, references if not NULL and without a row of that key. Every table is read once and
    gives all its keys and references, tagged with the key they belong to; one aggregate by key then decides all constraints.
    """
    keys = _key_uses()
    tags = {name: [] for name in tables}
    for key, found in keys.items():
        # Any NULL part makes the whole key NULL.
        value = " || '/' || ".join(f"cast({c} as string)" for c in found["columns"])
        tags[found["table"]].append(f"struct('{key}' as key, {value} as value, 0 as use)")
        for use, (child, constraint) in enumerate(found["uses"][1:], 1):
            tags[child].append(f"struct('{key}' as key, cast({constraint.removeprefix('fk_')} as string) as value, {use} as use)")
    parts = [df.select(F.expr(f"inline(array({', '.join(tags[name])}))")) for name, df in tables.items() if tags[name]]
    tagged = reduce(DataFrame.unionByName, parts).filter("use = 0 or value is not null")
    n_uses = max(len(k["uses"]) for k in keys.values())
    counts = tagged.groupBy("key", "value").agg(*[F.count_if(F.col("use") == u).alias(f"n{u}") for u in range(n_uses)])
    bad = ["struct(0 as use, if(value is null or n0 > 1, n0, 0) as n)"] + [f"struct({u} as use, if(n0 = 0, n{u}, 0) as n)" for u in range(1, n_uses)]
    sums = counts.select("key", F.expr(f"inline(array({', '.join(bad)}))")).groupBy("key", "use").agg(F.sum("n").alias("n"))
    constraints = [(key, use, *names) for key, found in keys.items() for use, names in enumerate(found["uses"])]
    every = sums.sparkSession.createDataFrame(constraints, "key string, use int, table_name string, constraint_name string")
    return every.join(sums, ["key", "use"], "left").select("table_name", "constraint_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_bad"))


CASCADE_TABLES = ["listings", "listing_history", "listing_images", "counties", "localities"]


def apply_removals(store: Store, removals: DataFrame) -> dict[str, tuple[int, int]]:
    """Delete what the removal requests name and commit the rewritten tables together.

    A listing request removes every listing whose landed url equals it, with its history and
    images; a county request removes the county with that canonical name and its localities.
    Listings in removed localities stay (check_keys reports them). Returns per table
    (rows removed, rows remaining).
    """
    before = {n: store.table(n) for n in ("listings", "listing_images", "counties", "localities", "history_open")}
    closed = store.table("history_closed") if store.has("history_closed") else None
    urls = removals.filter(F.col("kind") == "listing").select("url").filter(F.col("url").isNotNull()).distinct()
    gone_ids = (
        store.table("raw_listings").select("raw_id", "url").join(urls, "url").join(before["listings"].select("raw_id", "listing_id"), "raw_id").select("listing_id").distinct()
    )
    names = removals.filter(F.col("kind") == "county").select(canonical_place("county").alias("name")).filter(F.col("name").isNotNull()).distinct()
    gone_counties = before["counties"].join(names, "name", "left_semi").select("county_id")

    after = {
        "listings": before["listings"].join(gone_ids, "listing_id", "left_anti"),
        "listing_images": before["listing_images"].join(gone_ids, "listing_id", "left_anti"),
        "history_open": before["history_open"].join(gone_ids, "listing_id", "left_anti"),
        "counties": before["counties"].join(gone_counties, "county_id", "left_anti"),
        "localities": before["localities"].join(gone_counties, "county_id", "left_anti"),
    }
    if closed is not None:
        after["history_closed"] = closed.join(gone_ids, "listing_id", "left_anti")
    counts_before = {
        "listings": before["listings"].count(),
        "listing_images": before["listing_images"].count(),
        "counties": before["counties"].count(),
        "localities": before["localities"].count(),
        "listing_history": store_history(store).count(),
    }
    store.commit(replaces=after)
    counts_after = {
        "listings": store.table("listings").count(),
        "listing_images": store.table("listing_images").count(),
        "counties": store.table("counties").count(),
        "localities": store.table("localities").count(),
        "listing_history": store_history(store).count(),
    }
    return {t: (counts_before[t] - counts_after[t], counts_after[t]) for t in CASCADE_TABLES}
