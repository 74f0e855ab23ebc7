"""Repeated passages, removed by content-defined chunks.

A gear hash rolls over the bytes; a chunk ends before a word where the hash of the bytes just before it has
its top bits clear. So cuts depend on nearby text alone, and an insertion changes only the chunks it
touches. Chunks with the same digest are copies: the first stays. A passage seldom begins and ends where chunks do, so each
unbroken run of copies is compared with the text around its first occurrence and extended to its real ends. Short chunks
repeat by chance: only runs that are then as long as ``min_bytes`` are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import SLOTS, saved, slot_filter
from imoflow.llm.words import byte_set, slices, span_hashes, text_bytes
from imoflow.sources.store import FEW_KEYS

NEAR = 512  # bytes compared beyond each end of a run: more than a chunk, so a passage ends within them
REACH = 16  # bytes that the gear hash depends on
LEAST, MOST = 16, 256  # bytes of a chunk
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACE = byte_set("spaced") == 0


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in the bytes of some texts, and the end of the last."""
    if not len(data):
        return np.zeros(1, np.int64)
    gear = _GEAR[data]
    for step in (1, 2, 4, 8):  # each round doubles the number of bytes summed
        gear[step:] += gear[:-step] << np.uint16(step)
    space = _SPACE[data]
    at = np.arange(len(data), dtype=np.int32)
    breaks = space.copy()
    breaks[offsets[offsets < len(data)]] = True
    since = at - np.maximum.accumulate(np.where(breaks, at, 0))
    allowed = np.zeros(len(data), bool)
    allowed[1:] = ~space[1:] & space[:-1] & (gear[:-1] < 19_661)
    # Scripts without spaces, and other long runs, are cut between any two characters.
    allowed[1:] |= (since[1:] > 64) & (data[1:] & 0xC0 != 0x80) & (gear[:-1] < 1 << 11)
    cuts = np.flatnonzero(allowed)
    cuts = cuts[cuts - offsets[np.searchsorted(offsets, cuts, side="right") - 1] >= REACH]
    cuts = cuts[np.diff(cuts, prepend=-LEAST) >= LEAST]
    edges = np.union1d(cuts, offsets)
    sizes = np.diff(edges)
    more = (sizes - 1) // MOST
    if more.any():
        number = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        forced = np.repeat(edges[:-1], more) + number * MOST
        for _ in range(3):
            forced += data[forced.clip(max=len(data) - 1)] & 0xC0 == 0x80
        edges = np.union1d(edges, forced[forced < len(data)])
    return edges


def _chunks(batches: Iterator[pa.RecordBatch], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch["text"])
        edges = chunk_edges(data, offsets)
        starts, ends = edges[:-1], edges[1:]
        digest = span_hashes(data, starts, ends, fold=False)
        if known is not None:
            kept = known[(digest & np.uint64(SLOTS - 1)).astype(np.int64)]
            starts, ends, digest = starts[kept], ends[kept], digest[kept]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        begin = offsets[rows]
        columns = [batch["id"].take(pa.array(rows)), batch["version"].take(pa.array(rows)), pa.array(digest.view(np.int64)), pa.array((starts - begin).astype(np.int32)), pa.array((ends - begin).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "version", "digest", "start", "end"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both ends of every unbroken run of copied chunks, and where each end lies in the first occurrence.

    ``room`` tells how far a run may grow to the left without reaching its own original.
    """
    for batch in batches:
        out = []
        for i, (key, copies) in enumerate(zip(zip(batch["id"].to_pylist(), batch["version"].to_pylist()), batch["copies"].to_pylist())):
            runs: list[list[dict]] = []
            for copy in copies:
                if runs and runs[-1][1]["end"] == copy["start"]:
                    runs[-1][1] = copy
                else:
                    runs.append([copy, copy])
            for first, last in runs:
                span, size = (i, first["start"], last["end"]), first["end"] - first["start"]
                own = (first["first"]["id"], first["first"]["version"]) == key
                room = first["start"] - first["first"]["start"] - size if own else NEAR
                out.append((*span, True, room, first["first"]["id"], first["first"]["version"], first["first"]["start"]))
                out.append((*span, False, NEAR, last["first"]["id"], last["first"]["version"], last["first"]["start"] + last["end"] - last["start"]))
        i, start, end, left, room, source, version, at = zip(*out) if out else [()] * 8
        rows, kind = pa.array(i, pa.int64()), batch["id"].type
        columns = [batch["id"].take(rows), batch["version"].take(rows), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(left, pa.bool_()), pa.array(room, pa.int32()), pa.array(source, kind), pa.array(version, pa.int64()), pa.array(at, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "version", "start", "end", "left", "room", "source", "source_version", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before or after asked places of texts, on the side that is asked for."""
    for batch in batches:
        rows, places, sides, near = [], [], [], []
        for i, (text, asked) in enumerate(zip(batch["text"].to_pylist(), batch["places"].to_pylist())):
            raw = text.encode()
            for place in asked:
                at, left = place["at"], place["left"]
                rows.append(i)
                places.append(at)
                sides.append(left)
                near.append(raw[max(at - NEAR, 0) : at] if left else raw[at : at + NEAR])
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["source"].take(taken), batch["source_version"].take(taken), pa.array(places, pa.int32()), pa.array(sides, pa.bool_()), pa.array(near, pa.binary())], ["source", "source_version", "at", "left", "near"])


def _grown(raw: bytes, start: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """A run's span with what it shares beyond its ends, in whole words (or characters, where no word ends nearby)."""
    a = start - len(commonprefix([raw[max(start - NEAR, 0) : start][::-1], before[::-1]]))
    b = end + len(commonprefix([raw[end : end + NEAR], after]))
    begins = lambda i: not _SPACE[raw[i]] and (i == 0 or _SPACE[raw[i - 1]])  # the space before a run stays
    ends = lambda i: i == len(raw) or _SPACE[raw[i - 1]] or _SPACE[raw[i]]
    whole = lambda i: i == len(raw) or raw[i] & 0xC0 != 0x80
    left = next((i for i in range(a, start) if begins(i)), None)
    right = next((i for i in range(b, end, -1) if ends(i)), None)
    if left is None:
        left = next(i for i in range(a, start + 1) if whole(i)) if start - a > 64 else start
    if right is None:
        right = next(i for i in range(b, end - 1, -1) if whole(i)) if b - end > 64 else end
    return left, right


def _without(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, copies in zip(batch["text"].to_pylist(), batch["copies"].to_pylist()):
            raw, near = (text or "").encode(), {}
            for copy in copies or []:
                near.setdefault((copy["start"], copy["end"]), {})[copy["left"]] = copy["near"]
            runs: list[list[int]] = []
            for a, b in sorted(_grown(raw, *span, sides[True], sides[False]) for span, sides in near.items()):
                if runs and runs[-1][1] >= a:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            runs = [run for run in runs if run[1] - run[0] >= min_bytes]
            if runs:
                ends = [0, *(run[1] for run in runs)]
                text = b"".join(raw[a:b] for a, b in zip(ends, [*(run[0] for run in runs), len(raw)])).decode()
            texts.append(text)
            removed.append([{"start": a, "end": b} for a, b in runs])
        kept = [batch[n] for n in batch.schema.names if n not in ("text", "copies")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], [*(n for n in batch.schema.names if n not in ("text", "copies")), "text", "removed"])


def _those(texts: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Texts of some versions, perhaps with a few more, and all others, which then needn't be moved to meet anything.

    Only 32-bit hashes of the versions are sent to the texts. Where there are too many for that, all texts count as the first kind.
    """
    hashes = saved(versions.select(F.hash("version").alias("hash")).distinct(), "versions")
    if hashes.count() > FEW_KEYS:
        return texts, None
    found = F.hash(texts["version"]) == hashes["hash"]
    return texts.join(F.broadcast(hashes), found, "left_semi"), texts.join(F.broadcast(hashes), found, "left_anti")


def remove_repeats(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Cut passages out of texts that stand earlier in the corpus, by order of id and place.

    Returns one row per input row: the id, text without its repeats, and removed (byte spans of the old
    text). A text that is all repeats becomes empty; a NULL text stays NULL; unique texts stay as they are.
    Rows equal in id and text are one document, treated alike. Other columns are ignored, but for those
    named in ``carry``, which are returned as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"), F.struct(F.lit(True).alias("c"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("carried"))
    chunked = texts.select("id", "version", "text")
    schema = f"id {id_type}, version bigint, digest bigint, start int, end int"
    place = F.struct("id", "version", "start")
    firsts = chunked.mapInArrow(lambda b: _chunks(b, None), schema).groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = saved(firsts.where("first < last").select("digest", "first"), "repeated-chunks")
    known = slot_filter(firsts, "digest")
    copies = chunked.mapInArrow(lambda b: _chunks(b, known), schema).join(firsts, "digest").where(place > F.col("first"))
    copies = copies.groupBy("id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end", "first"))).alias("copies"))
    ends = copies.mapInArrow(_ends, f"id {id_type}, version bigint, start int, end int, left boolean, room int, source {id_type}, source_version bigint, at int")
    ends = saved(ends, "repeat-ends")

    # Many copies ask for the same place of one original: it is read once. Keys are structs, in which NULL ids are equal, so what
    # was grouped by a key needn't be moved again to be joined by it.
    asked = ends.groupBy("source", "source_version").agg(F.collect_set(F.struct("at", "left")).alias("places"))
    originals = _those(chunked, ends.select(F.col("source_version").alias("version")))[0]
    originals = originals.join(asked, originals["id"].eqNullSafe(asked["source"]) & (originals["version"] == asked["source_version"]))
    around = originals.select("source", "source_version", "text", "places").mapInArrow(_surroundings, f"source {id_type}, source_version bigint, at int, left boolean, near binary")
    place = F.struct("source", "source_version", "at", "left").alias("place")
    around = around.select(place, "near").dropDuplicates(["place"])
    near = F.expr("if(left and room < length(near), substring(near, length(near) - room + 1), near)")
    grown = ends.select("id", "version", "start", "end", "left", "room", place).join(around, "place")
    document = F.struct("id", "version").alias("document")
    copies = grown.select(document, F.struct("start", "end", "left", near.alias("near")).alias("copy")).groupBy("document").agg(F.collect_set("copy").alias("copies"))
    some, others = _those(texts, ends.select("version"))
    joined = some.select("id", "carried", "text", document).join(copies, "document", "left").select("id", "carried", "text", "copies")
    cut = joined.mapInArrow(lambda b: _without(b, min_bytes), f"id {id_type}, carried {texts.schema['carried'].dataType.simpleString()}, text string, removed array<struct<start:int,end:int>>")
    if others is not None:
        cut = cut.union(others.select("id", "carried", "text", F.expr("cast(array() as array<struct<start:int,end:int>>)")))
    return cut.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "removed", *(F.col("carried")[f"c{i}"].alias(c) for i, c in enumerate(carry)))
