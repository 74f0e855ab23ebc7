"""Mixing the sources of a corpus to target weights.

Words are added up per source and shared out again by weight. A source's rate is its share over its size: each
of its documents stands in the mix as often as the whole part of the rate says, and once more with a chance of the
remaining fraction. That draw depends on a hash of the document alone, so the mix needs no shuffle of texts, and
reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imoflow.llm.common import saved

# A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``number``, the place from 0 of each row in the order given, without bringing all rows into one task."""
    ordered = saved(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # one row a partition
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    return ordered.withColumn("_part", part).join(parts, "_part").withColumn("number", place).drop("_at", "_part", "_before")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that the mix should take from each source: source, source_size and target.

    ``sizes``: source and size. Sources in order of their names (by code point, NULL last) take the weights in turn. They
    share ``share`` times all words; none gets more than ``most`` times its own, and what is over goes to the others
    by weight.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = saved(sources.select("source", "source_size", weight.alias("weight")), "source-sizes")
    bound = F.col("source_size") * F.lit(float(most))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight; it only rises, as more sources reach their bound
    while True:
        full = bound < F.col("weight") * level
        taken, free = sources.agg(F.sum(F.when(full, bound)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (taken or 0)) / free if free else level
        if higher <= level:
            return sources.select("source", "source_size", F.least(bound, F.col("weight") * level).alias("target"))
        level = higher


def _copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies`` to rows with a source and a ``draw`` from [0, 1)."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    known = targets.withColumnRenamed("source", "_source")
    return rows.join(known, rows["source"].eqNullSafe(known["_source"]), "left").withColumn("copies", copies)


def _draw(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 11) * F.lit(2.0**-53)


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document stands in the mix.

    Returns one row per input row: the id, source, size (words), source_size, target (words that the mix should take from
    the source) and copies. A NULL text has no words; NULL is a source of its own, the last one. Rows
    equal in id and text draw alike. A source without words has the target 0 and no copies. Other columns are ignored; an
    empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(text_col).alias("size"), _draw(id_col, text_col).alias("draw"))
    rows = saved(rows, "document-sizes")
    mixed = _copies(rows, source_targets(rows, weights, share, most))
    return mixed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every input row, with all its columns, as often as ``plan_mix`` says."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), _draw(id_col, text_col).alias("draw"))
    sizes = docs.select(F.col(source_col).alias("source"), n_words(text_col).alias("size"))
    mixed = _copies(rows, source_targets(sizes, weights, share, most)).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
