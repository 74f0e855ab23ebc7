"""Packing tokenized documents into sequences of a fixed size, by exact complements of lengths.

Only the number of pieces of each length decides a good packing, and there are no more lengths than a
sequence has places. So the plan is made from that small histogram: a sequence begins with the longest
piece left, and its gap is looked up among the single lengths, the sums of two and the sums of three. A
combination that fills the gap exactly is taken as often as its lengths last; where none does, the
largest piece that fits goes in and the rest of the gap is looked up again. Each kind of sequence then
takes a range of the pieces of each length, numbered across the cluster.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from imoflow.llm.common import saved
from imoflow.llm.words import slices, span_hashes, text_bytes

# Chunks of text whose ids one worker remembers; when full, they are encoded anew.
MOST_CHUNKS = 700_000
# Pieces numbered together by one task.
BUCKET_ROWS = 50_000

# Letters that stand for bytes in byte-level vocabularies: printable bytes for themselves, others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class ChunkEncoder:
    """Encodes whole texts from the ids of their chunks, each encoded once.

    For vocabularies that drop white space, fold case and split letters from punctuation: texts are cut
    at ASCII white space and where ASCII letters meet other ASCII characters, except after an apostrophe.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()
        kind = np.full(256, 4)  # 0 white space, 1 letter, 2 other ASCII, 3 apostrophe, 4 beyond ASCII
        kind[:128] = 2
        kind[[*range(65, 91), *range(97, 123)]] = 1
        kind[[32, *range(9, 14)]] = 0
        kind[39] = 3
        self.kind = kind.astype(np.uint8)
        self.cut = np.zeros((5, 5), bool)  # between which neighbours
        self.cut[0, 1:] = self.cut[1:, 0] = True
        self.cut[1, [2, 3]] = self.cut[2, 1] = True

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.begins, self.filled = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    def remember(self, value: int, ids: list[int]) -> int:
        place, end = len(self.known), self.filled + len(ids)
        while end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        if place + 2 > len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
        self.pool[self.filled : end] = ids
        self.begins[place], self.begins[place + 1], self.filled = self.filled, end, end
        self.known[value] = place
        return place

    def encode_chunk(self, chunk: str) -> list[int]:
        # A run of letters is one word to the vocabulary; a capital sigma's lower case depends on its place.
        word = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        if word.isalpha() and "Σ" not in word and (word := word.lower()).isalpha():
            return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text, without added tokens."""
        if len(self.known) > MOST_CHUNKS:
            self.clear()
        data, offsets = text_bytes(texts)
        kind = self.kind[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cut[kind[:-1], kind[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        full = kind[edges[:-1]] != 0
        starts, ends = edges[:-1][full], edges[1:][full]
        codes, values = pd.factorize(span_hashes(data, starts, ends))
        first = np.empty(len(values), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        raw, places = data.tobytes(), np.empty(len(values), np.int64)
        for i, (value, a, b) in enumerate(zip(values.tolist(), starts[first].tolist(), ends[first].tolist())):
            place = self.known.get(value)
            places[i] = self.remember(value, self.encode_chunk(raw[a:b].decode())) if place is None else place
        begins, sizes = self.begins[places][codes], (self.begins[places + 1] - self.begins[places])[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])]
        rows = total[np.searchsorted(starts, offsets)]
        out = [ids[a:b] for a, b in zip(rows, rows[1:])]
        for token in self.special:  # cuts may fall inside these, so such texts are encoded whole
            for i in np.flatnonzero(pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)):
                out[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
        return out


_encoders: dict[str, ChunkEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, checksum: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, add ``end_id`` after each, and cut only what is longer than ``size``.

    Returns per piece: the document's id, piece (from 0), start (ids before it), length, and ``ids`` or,
    with ``checksum``, ids_crc32 of the ids as little-endian 32-bit numbers. A NULL or empty text is one
    piece of one id; repeated ids and texts keep their rows; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    last, last_type = (("ids_crc32", "bigint") if checksum else ("ids", "array<int>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = ChunkEncoder(tokenizer)
        for batch in slices(batches, "text"):
            rows, piece, start, length, held = [], [], [], [], []
            for row, ids in enumerate(_encoders[tokenizer].encode(batch["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    rows.append(row), piece.append(at // size), start.append(at), length.append(len(part))
                    held.append(zlib.crc32(part.tobytes()) if checksum else part.astype(np.int32))
            columns = [batch["id"].take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(held, pa.int64() if checksum else pa.list_(pa.int32()))], ["id", "piece", "start", "length", last])

    cut = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, {last} {last_type}")
    return cut.withColumnRenamed("id", id_col)


class _Lengths:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.index()

    def index(self) -> None:
        there = self.left > 0
        self.sums = np.zeros_like(there)
        for a in np.flatnonzero(there):
            self.sums[a:] |= there[: len(there) - a]

    def pair(self, gap: int) -> list[int]:
        there = self.left > 0
        for a in np.flatnonzero(there[1:gap] & there[gap - 1 : 0 : -1])[::-1] + 1:
            if 2 * a != gap or self.left[a] > 1:
                return [int(a), int(gap - a)]
        return []

    def triple(self, gap: int) -> list[int]:
        for a in np.flatnonzero((self.left[1:gap] > 0) & self.sums[gap - 1 : 0 : -1])[::-1] + 1:
            self.left[a] -= 1
            found = self.pair(gap - a)
            self.left[a] += 1
            if found:
                return [int(a), *found]
            self.sums[gap - a] = self.left[gap - a] > 1 and self.sums[gap - a] and bool(self.pair(gap - a))
        return []

    def exact(self, gap: int) -> list[int]:
        """One, two or three lengths left that fill the gap exactly."""
        return [gap] if self.left[gap] > 0 else self.pair(gap) or self.triple(gap)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Kinds of sequences, each as its lengths in order and how many sequences take them, using all pieces."""
    lengths, kinds, longest = _Lengths(counts, size), [], size
    while True:
        while longest and not lengths.left[longest]:
            longest -= 1
        if not longest:
            return kinds
        taken, gap = [longest], size - longest
        lengths.left[longest] -= 1
        while gap:
            more = lengths.exact(gap)
            if not more:
                fitting = np.flatnonzero(lengths.left[1 : gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1]) + 1]
            taken += more
            gap -= sum(more)
            for length in more:
                lengths.left[length] -= 1
        uses = Counter(taken)
        again = min(int(lengths.left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            lengths.left[length] -= n * again
        kinds.append((taken, again + 1))


def _ranges(kinds: list[tuple[list[int], int]], size: int) -> pd.DataFrame:
    """For each length, which of its numbered pieces go to which sequences and where in them."""
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for taken, times in kinds:
        offset = 0
        for length in taken:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "begin", "sequence", "offset"]).sort_values(["length", "begin"])


def pack(pieces: DataFrame, size: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """Place pieces in as few sequences of at most ``size`` ids as the plan finds.

    Adds sequence_id and offset to each row of ``pieces`` (id, piece, length and any more columns); the
    pieces of a sequence lie without gaps from 0. Lengths must be 1 to ``size``. An empty table gives no
    rows. The driver holds at most ``size`` counts; pieces of one length are numbered in many buckets.
    """
    pieces = saved(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranges = _ranges(plan_sequences(counts, size), size)
    keys = ranges["length"].to_numpy(np.int64) << 48 | ranges["begin"].to_numpy(np.int64)
    begins, sequences, offsets = (ranges[c].to_numpy(np.int64) for c in ("begin", "sequence", "offset"))

    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["_number"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 48 | number, side="right") - 1
            columns = {n: batch[n] for n in kept} | {"sequence_id": pa.array(sequences[at] + number - begins[at]), "offset": pa.array(offsets[at])}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    buckets = max(1, sum(counts.values()) // BUCKET_ROWS)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_bucket").count().select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(id_col, "piece"))
    numbered = dealt.withColumn("_inside", inside).join(bases, ["length", "_bucket"]).withColumn("_number", F.col("_base") + F.col("_inside") - 1)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.select(*kept, "_number").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
