"""Join and window helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _chosen(df: DataFrame, keys: list[str], order: list, value_cols: list[str], choose) -> DataFrame:
    """One row per key, chosen by ``order``. Columns that it names are not packed a second time as values."""
    names = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    parts = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*parts, *[F.col(c) for c in value_cols if c not in names])
    return df.groupBy(*keys).agg(choose(packed).alias("_w")).select(*keys, *[F.col(f"_w.{names.get(c, c)}").alias(c) for c in value_cols])


def first_by(df: DataFrame, keys: list[str], order: list, value_cols: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, of columns or their names.

    Written as ``min(struct(order..., values...))`` so the choice is a partial aggregate:
    each task pre-reduces its rows before the shuffle, and a key holding a large share of the
    rows never has to be gathered and sorted in a single task.
    """
    return _chosen(df, keys, order, value_cols, F.min)


def last_by(df: DataFrame, keys: list[str], order: list, value_cols: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (partial aggregate, see ``first_by``)."""
    return _chosen(df, keys, order, value_cols, F.max)


def with_feed(rows: DataFrame, feeds: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with some columns of their feed, as by a left join.

    The few feeds go into the plan as one value. For a stream that is cheaper than a join, which sends every micro-batch a table of them.
    """
    all_feeds = feeds.agg(F.collect_list(F.struct("feed_id", *columns))).scalar()
    found = rows.withColumn("_feeds", all_feeds).withColumn("_feed", F.expr("explode_outer(filter(_feeds, f -> f.feed_id = feed_id))"))
    return found.select(*rows.columns, *[f"_feed.{c}" for c in columns])
