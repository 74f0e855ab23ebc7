"""Quality selection by importance resampling.

Two generative models over hashed n-grams, of texts labelled good and of all texts, give each document a
weight: how much likelier good texts are to hold what it holds. Documents are then sampled by their
weights with the Gumbel top-k trick, without replacement and in one pass.

The n-grams are whole words, runs of symbols, and a mark for a word said six times over. Each has two
places in a table of fixed size and counts for no more than the weaker of them says, so a word isn't taken
for another one that shares a place with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import saved
from imoflow.llm.words import byte_set, slices, words

PLACES = 1 << 20
# Labelled rows that the models are fitted on at most: those with the smallest hashes of their ids.
MOST_LABELLED = 20_000
# Good texts that every n-gram is taken to have been met in besides, and to have been expected in.
PRIOR = 5.0
# Log ratios nearer to 0 than this, or fewer standard errors from it, tell chance, not quality.
LEAST_RATIO, LEAST_ERRORS = 0.7, 5.0
_WORD = byte_set("symbols")


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both places of each text's distinct n-grams."""
    found = words(texts, _WORD)
    for a, b in zip(found.first, found.first[1:]):
        own, h = found.hashes[a:b].copy(), found.hashes[a:b]
        same = h[1:] == h[:-1]
        for step in (1, 1, 2):  # then each stands for five equal pairs in a row
            same = same[step:] & same[:-step]
        own[: len(same)][same] = 0
        own = np.unique(own)
        yield (own & np.uint64(PLACES - 1)).astype(np.int64), (own >> np.uint64(40) & np.uint64(PLACES - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, PLACES + 1), np.int64)  # of all texts and of good ones; the last place counts the texts
    for batch in slices(batches, "text"):
        for good, own in zip(batch["good"].to_pylist(), _features(batch["text"])):
            places = np.unique(np.concatenate([*own, [PLACES]]))
            counts[0, places] += 1
            if good:
                counts[1, places] += 1
    there = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(c[there]) for c in counts)], ["place", "every", "good"])


def log_ratios(every: np.ndarray, liked: np.ndarray, n_every: int, n_good: int) -> np.ndarray:
    """How much likelier good texts hold each place than all texts do, where that isn't chance."""
    expected = every * (n_good / n_every)
    ratios = np.log((liked + PRIOR) / (expected + PRIOR))
    errors = 2 * (np.sqrt(liked + 0.375) - np.sqrt(expected + 0.375))
    return np.where((np.abs(ratios) < LEAST_RATIO) | (np.abs(errors) < LEAST_ERRORS), 0, ratios)


def fit_ratios(docs: DataFrame, labels: DataFrame, good: Column, most_labelled: int = MOST_LABELLED, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of both models for each place of an n-gram; all 0 where the labels tell nothing.

    The model of all texts counts every document, labelled or not.
    """
    known = labels.select(F.col(id_col).alias("id"), good.alias("good")).where("id is not null and good is not null")
    known = known.orderBy(F.xxhash64("id"), "id", "good").limit(most_labelled).groupBy("id").agg(F.min("good").alias("good"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id", "left").select("good", "text")
    counted = texts.mapInArrow(_count, "place bigint, every bigint, good bigint").groupBy("place").agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toArrow()
    place, every, liked = (counted[c].to_numpy() for c in ("place", "every", "good"))
    n_every, n_good = every[place == PLACES].sum(), liked[place == PLACES].sum()
    ratios = np.zeros(PLACES + 1, np.float32)
    if n_good:
        ratios[place] = log_ratios(every, liked, n_every, n_good)
    return ratios[:PLACES]


def log_weights(texts: pa.Array, ratios: np.ndarray) -> list[float]:
    """Sum of the log ratios of each text's n-grams, at most 0."""
    pairs = ((ratios[a], ratios[b]) for a, b in _features(texts))
    return [min(0.0, float(np.where(np.abs(x) < np.abs(y), x, y).sum())) for x, y in pairs]


def nth_largest(df: DataFrame, column: str, n: int) -> float:
    """The n-th largest value of a column, by counting in ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    for _ in range(5):
        width = (high - low) / 4096
        if not width:
            break
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(4095)).cast("int")
        counts = {r["part"]: r["count"] for r in df.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count().collect()}
        for place in sorted(counts, reverse=True):
            if above + counts[place] >= n:
                break
            above += counts[place]
        low, high = low + place * width, low + (place + 1) * width if place < 4095 else high
    return low


def resample(docs: DataFrame, labels: DataFrame, good: Column, sharpness: float = 4.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose the documents that read like those labelled good.

    ``good`` is a boolean over ``labels``, which shares the id column. A document's log_weight is the sum of
    the log ratios of its n-grams, at most 0 where nothing speaks against it. As many documents are kept as
    the weights (to the power ``sharpness``, at most 1 each) add up to: those with the largest keys, the
    sharpened log_weight plus Gumbel noise drawn from a hash of id and text. Returns one row per input row:
    the id, log_weight, sample_key and kept. A NULL or empty text has nothing against it; equal rows share
    their fate; without labels everything is kept; other columns are ignored.
    """
    ratios = fit_ratios(docs, labels, good, id_col=id_col, text_col=text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], batch["draw"], pa.array(log_weights(batch["text"], ratios), pa.float64())], ["id", "draw", "log_weight"])

    draw = (F.shiftrightunsigned(F.xxhash64(id_col, text_col), 11) + 0.5) / float(1 << 53)
    weighed = docs.select(F.col(id_col).alias("id"), draw.alias("draw"), F.col(text_col).alias("text")).mapInArrow(weigh, f"id {id_type}, draw double, log_weight double")
    weighed = saved(weighed.select("id", "log_weight", (sharpness * F.col("log_weight") - F.log(-F.log("draw"))).alias("sample_key")), "weights")
    size = weighed.agg(F.sum(F.exp(sharpness * F.col("log_weight")))).first()[0]
    least = nth_largest(weighed, "sample_key", max(1, round(size))) if size else 0.0
    return weighed.withColumnRenamed("id", id_col).withColumn("kept", F.col("sample_key") >= least)
