"""Language-model scores from a log-frequency Bloom filter.

Counts of words and of word pairs are kept as levels, one for each doubling, and a gram is put into the
filter once a level. So its count is read off by probing one level after the other until a probe misses.
The filter grows with the corpus and forgets no gram, so it is kept in segments, each as large as its grams need. Texts
are scored in parts of bounded size: the grams of a part go to the tasks that hold their segments, and their levels come back.

The exact word counts stay in a table. Frequent words, of a bounded number, go to the workers; the
others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import saved
from imoflow.llm.words import byte_set, mix, slices, words

BITS_EACH, PROBES = 12, 4
MOST_FREQUENT = 1 << 20
SEGMENT_TOKENS = 500_000
# Grams that a task gathers before it deals them out: bounds its memory.
DEALT_GRAMS = 6_000_000
END = np.uint64(0x5851F42D4C957F2D)
_WORD, _PAIR, _LEVEL = byte_set("spaced"), np.uint64(0x9E3779B97F4A7C15), 0xD1B54A32D192ED03


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by END, and where each text begins."""
    found = words(texts, _WORD)
    first = found.first + np.arange(len(found.first))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(found.hashes)) + found.rows] = found.hashes
    return tokens, first


def _gram(hashes: np.ndarray) -> np.ndarray:
    """Hashes as the filter knows them: of their first 48 bits, which is what gets shuffled."""
    return hashes & np.uint64(0xFFFF_FFFF_FFFF_0000)


def _written(grams: np.ndarray) -> bytes:
    return grams.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _read(written: bytes) -> np.ndarray:
    grams = np.zeros((len(written) // 6, 8), np.uint8)
    grams[:, 2:] = np.frombuffer(written, np.uint8).reshape(-1, 6)
    return grams.view(np.uint64).ravel()


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text follows on an END."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return mix(before * _PAIR + tokens)


def _totals(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and the sum of their counts."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(first, append=len(values)) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        token, n = _totals(*(np.concatenate(x) for x in zip(*parts)))
        parts.clear()
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64))], ["token", "n"])

    for batch in slices(batches, "text"):
        parts.append(_totals(_tokens(batch["text"])[0]))
        if sum(len(p[0]) for p in parts) > 3_000_000:
            yield merged()
    if parts:
        yield merged()


def _probe(n_bits: int, grams: np.ndarray, level: int) -> np.ndarray:
    """Places of the grams' probes in a segment of ``n_bits`` (a power of two), for one level."""
    h = mix(grams + np.uint64(level * _LEVEL % 2**64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(n_bits - 1) for i in range(PROBES)])


def read_levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Number of levels at which each gram is found in a segment's packed bits; 0 for one not in it."""
    levels, left, level = np.zeros(len(grams), np.uint8), np.arange(len(grams) if len(bits) else 0), 0
    while len(left):
        hit = np.ones(len(left), bool)
        for p in _probe(8 * len(bits), grams[left], level):
            hit &= bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 == 1
        left = left[hit]
        level += 1
        levels[left] = level
    return levels


def about(levels: np.ndarray) -> np.ndarray:
    """About how often grams with so many levels were met: 1, or the middle of the last doubling."""
    return np.where(levels > 1, 0.7 * 2.0 ** levels, levels)


def _by_segment(grams: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """For grams in order: where each segment's begin and end, and which segments have any."""
    edges = np.searchsorted(grams >> np.uint64(65 - segments.bit_length()), np.arange(segments + 1))
    return edges, np.flatnonzero(np.diff(edges))


def build_filter(texts: DataFrame, segments: int) -> DataFrame:
    """Segments (segment, bits) of the filter of all words and pairs in the column ``text``; the first bits of a gram tell its segment."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def parts() -> pa.RecordBatch:
            gram = np.concatenate(held)
            held.clear()
            gram, n = _totals(gram)
            edges, filled = _by_segment(gram, segments)
            n = np.minimum(n, 2**31 - 1).astype(np.int32)
            cut = lambda x, write: pa.array([write(x[edges[s] : edges[s + 1]]) for s in filled], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), cut(gram, _written), cut(n, np.ndarray.tobytes)], ["segment", "grams", "counts"])

        for batch in slices(batches, "text"):
            tokens, _ = _tokens(batch["text"])
            held += [_gram(tokens), _gram(_pairs(tokens))]
            if sum(map(len, held)) > DEALT_GRAMS:
                yield parts()
        if held:
            yield parts()

    def fill(part: pa.Table) -> pa.Table:
        gram = np.concatenate([_read(x.as_py()) for x in part["grams"]])
        gram, n = _totals(gram, np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in part["counts"]]))
        levels = np.floor(np.log2(n)).astype(np.int64) + 1
        bits = np.zeros(1 << max(3, int(levels.sum() * BITS_EACH - 1).bit_length()), bool)
        for level in range(int(levels.max(initial=0))):
            bits[_probe(len(bits), gram[levels > level], level).ravel().astype(np.int64)] = True
        return pa.table({"segment": part["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    dealt = texts.select("text").mapInArrow(deal, "segment int, grams binary, counts binary")
    return saved(dealt.groupBy("segment").applyInArrow(fill, "segment int, bits binary"), "filter")


def score(docs: DataFrame, held_out: Column, pair_weight: float = 0.1, segment_tokens: int = SEGMENT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by a model of words and word pairs learnt from those not held out.

    Tokens are the runs between ASCII white space, with A-Z as a-z, and an end. Returns one row per input
    row: the id, held_out, n_tokens, n_known (met in training), train_tokens, base_score and score, log10
    probabilities of the text: by exact word counts with 0.1 added to each, and by the filter, where a
    pair's share of its first word's count has the weight ``pair_weight`` beside the word's own chance.
    A NULL text is empty: one end. A NULL in ``held_out`` counts as false. Repeated rows count as often as they
    stand there; other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = texts.where("not held_out").select("text")
    counts = saved(training.mapInArrow(_count_words, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")), "word-counts")
    doublings = {r["k"]: r for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("k")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()}
    n_tokens, n_words = sum(r["tokens"] for r in doublings.values()), sum(r["words"] for r in doublings.values())
    least, frequent = 64, 0
    while least and frequent + (doublings[least - 1]["words"] if least - 1 in doublings else 0) <= MOST_FREQUENT:
        least -= 1
        frequent += doublings[least]["words"] if least in doublings else 0
    known = counts.where(F.col("n") >= F.lit(2.0**least)).toArrow()
    token, count = known["token"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.argsort(token)
    token, count = np.append(token[order], np.uint64(2**64 - 1)), np.append(count[order], 0)
    segments = 1 << max(3, (n_tokens // segment_tokens).bit_length())
    bits = build_filter(training, segments)
    total = n_tokens + 0.1 * (n_words + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            written = pa.BufferOutputStream()
            with pa.ipc.new_stream(written, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([written.getvalue().to_pybytes()], pa.binary())], ["rows"])

    def unpack(rows: pa.Scalar) -> pa.RecordBatch:
        return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()

    def look_up(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact counts of frequent words (0 for others), which words those are, and the grams to ask the filter for."""
        each, place = np.unique(tokens, return_inverse=True)
        at = np.searchsorted(token, each)
        at[at == len(token)] = 0
        known = (token[at] == each) & (count[at] > 0)
        exact = known[place]
        return np.where(known, count[at], 0.0)[place], exact, _gram(np.concatenate([tokens[~exact], _pairs(tokens)]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch["part"], batch["rows"]):
                grams = np.unique(look_up(_tokens(unpack(rows)["text"])[0])[2])
                edges, filled = _by_segment(grams, segments)
                cut = pa.array([_written(grams[edges[s] : edges[s + 1]]) for s in filled], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(filled)), pa.array(filled.astype(np.int32)), cut], ["part", "segment", "grams"])

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        held = np.frombuffer(segment["bits"][0].as_py() if segment.num_rows else b"", np.uint8)
        levels = [read_levels(held, _read(g.as_py())).tobytes() for g in asked["grams"]]
        return pa.table({"part": asked["part"], "segment": asked["segment"], "levels": pa.array(levels, pa.binary())})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, levels in zip(batch["rows"], batch["levels"]):
                rows = unpack(rows)
                tokens, first = _tokens(rows["text"])
                n, exact, grams = look_up(tokens)
                known = about(np.frombuffer(b"".join(levels.as_py()), np.uint8))[np.unique(grams, return_inverse=True)[1]]
                met, others = n.copy(), len(grams) - len(tokens)
                met[~exact] = known[:others]
                before = np.concatenate([[met[tokens == END][0]], met[:-1]])
                pair = np.minimum(known[others:] / np.maximum(before, 1), 1)
                chance = (1 - pair_weight * (before > 0)) * (met + 0.1) / total + pair_weight * (before > 0) * pair
                add = lambda x: np.add.reduceat(x, first[:-1])
                rare = np.flatnonzero(~exact)
                ends = np.searchsorted(rare, first).astype(np.int32)
                columns = [pa.array(np.diff(first)), pa.array(add(exact.astype(np.int64))), pa.array(add(np.where(exact, np.log10(n + 0.1), 0.0))), pa.array(add(np.log10(chance))), pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare].view(np.int64)))]
                yield pa.RecordBatch.from_arrays([rows["id"], rows["held_out"], *columns], ["id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    parts = texts.mapInArrow(pack, "rows binary")
    parts = saved(parts.withColumn("part", F.monotonically_increasing_id()), "score-parts")
    asked = parts.mapInArrow(ask, "part bigint, segment int, grams binary")
    answers = asked.groupBy("segment").cogroup(bits.groupBy("segment")).applyInArrow(answer, "part bigint, segment int, levels binary")
    # Grams are asked for in order and segments are told by their first bits, so the answers join in order of segments.
    answers = answers.groupBy("part").agg(F.transform(F.sort_array(F.collect_list(F.struct("segment", "levels"))), lambda a: a["levels"]).alias("levels"))
    scored = parts.join(answers, "part").select("rows", "levels").mapInArrow(weigh, f"id {id_type}, held_out boolean, n_tokens bigint, known bigint, base double, score double, rare array<bigint>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = counts.where(F.col("n") < F.lit(2.0**least))
    rare = scored.select("row", F.explode("rare").alias("token")).join(others, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest"))
    base = F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )
