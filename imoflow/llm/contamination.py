"""Benchmark passages in a corpus, found by winnowed fingerprints.

A window is a run of ten words. Of the hashes of its runs of five words the smallest is its fingerprint,
so a window has the same fingerprint wherever it stands, neighbouring windows mostly share theirs, and no
shared window can be missed. Documents and benchmark meet on fingerprints; a match is then extended to
the whole window, and overlapping windows to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import SLOTS, saved, slot_filter
from imoflow.llm.words import Words, byte_set, grams, mix, slices, words

WINDOW, RUN = 10, 5
_WORD = byte_set("alnum")


def _windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every run of ``length`` words; shorter runs are their own fingerprint."""
    if length < WINDOW:
        first, value = grams(found, length)
        return first, value, value
    first, value = grams(found, RUN)
    runs = np.zeros(len(found.hashes), np.uint64)
    runs[first] = value
    rows = found.rows
    first = np.flatnonzero(rows[: -WINDOW + 1] == rows[WINDOW - 1 :]) if len(rows) >= WINDOW else np.zeros(0, np.int64)
    least = runs[first]
    for i in range(1, WINDOW - RUN + 1):
        np.minimum(least, runs[first + i], out=least)
    return first, least, mix(runs[first] * np.uint64(0x9E3779B97F4A7C15) + runs[first + RUN])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = words(batch["text"], _WORD)
        sizes, rows = np.minimum(np.diff(found.first), WINDOW), found.rows
        for length in np.unique(sizes[sizes > 0]).tolist():
            first, mark, value = _windows(found, length)
            own = sizes[rows[first]] == length
            columns = [batch["item_id"].take(pa.array(rows[first[own]])), pa.array(np.full(own.sum(), length, np.int32)), pa.array(mark[own].view(np.int64)), pa.array(value[own].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "length", "mark", "value"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the words of each document that lie in a window of ten words shared with a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z as a-z; an item of fewer
    than ten words is one window. Returns one row per input row: the id, n_words, n_hit, items (ids of the
    items found, as strings in order) and spans (first word and end of each passage hit). NULL and empty
    texts have no words and hit nothing; repeated ids keep their rows; items with a NULL id count as hits
    without being listed; other columns are ignored.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    windows = saved(items.mapInArrow(_item_windows, f"item_id {item_type}, length int, mark bigint, value bigint").distinct(), "windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    known = slot_filter(windows, "mark")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch["text"], _WORD)
            hits = []
            for length in lengths:
                first, mark, value = _windows(found, length)
                kept = known[(mark & np.uint64(SLOTS - 1)).astype(np.int64)]
                hits.append((first[kept], np.full(kept.sum(), length), mark[kept], value[kept]))
            first, length, mark, value = (np.concatenate(x) for x in zip(*hits)) if hits else [np.zeros(0, np.uint64)] * 4
            order = np.argsort(first, kind="stable")
            first, length = first[order].astype(np.int64), length[order]
            rows = found.rows[first]
            fields = {"start": pa.array((first - found.first[rows]).astype(np.int32)), "length": pa.array(length.astype(np.int32)), "mark": pa.array(mark[order].view(np.int64)), "value": pa.array(value[order].view(np.int64))}
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            hit = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([*fields.values()], [*fields]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(found.first)), hit], ["id", "n_words", "hits"])

    probed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(probe, f"id {id_type}, n_words bigint, hits array<struct<start:int,length:int,mark:bigint,value:bigint>>")
    probed = saved(probed.withColumn("row", F.monotonically_increasing_id()), "probed")
    shared = probed.where(F.size("hits") > 0).select("row", F.inline("hits")).join(windows, ["length", "mark", "value"])
    found = shared.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("at"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    joined = F.expr("""aggregate(at, cast(array() as array<struct<start:int,end:int>>), (done, x) ->
        if(size(done) > 0 and element_at(done, -1).end >= x.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.start + x.length)))),
           concat(done, array(named_struct('start', x.start, 'end', x.start + x.length)))))""")
    found = found.select("row", "items", joined.alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (
        probed.drop("hits").join(found, "row", "left")
        .withColumn("spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")))
        .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"), "spans")
    )
