"""Documents whose shingle sets are nearly equal, joined on parity sketches.

The hashes of a set are dealt to buckets and each bucket keeps the XOR of its own. A shingle that only one
of two sets holds changes one bucket, so the number of buckets that differ is at most the size of the
symmetric difference. A similarity bounds that difference by the sizes of the sets: with one bucket more
than the bound, linked sets agree in a whole bucket. Sets are sketched per band of sizes, meet on equal
buckets and are then compared in full. A few buckets more than that let each set leave out its most frequent ones.

Equal sets are one class from the start, and a class is compared first with the smallest member of each
bucket it is in. Only buckets whose members still lie in different components need more comparisons. Sets
are fetched and compared in full only for pairs whose parity bits differ in no more places than a link allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imoflow.llm.common import SLOTS, components, saved, slot_filter
from imoflow.llm.words import Words, byte_set, grams, mix, slices, words

_WORD = byte_set("spaced")
PARITY_BITS = 1024
SPARE = 8  # one more bucket for each so many that may differ


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of PARITY_BITS places: whether an odd number of hashes falls on it."""
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts & 1 == 1).view(np.uint64)


def shingle_sets(found: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of n words; of all its words, if they are fewer."""
    first, value = grams(found, n)
    ends, sets = np.searchsorted(first, found.first), []
    for row, (a, b) in enumerate(zip(ends, ends[1:])):
        if a == b and found.first[row] < found.first[row + 1]:
            own = found.hashes[found.first[row] : found.first[row + 1]]
            sets.append(grams(Words(found.data, found.starts, found.ends, own, np.array([0, len(own)])), len(own))[1])
            continue
        ordered = np.sort(value[a:b])
        sets.append(ordered[np.diff(ordered, prepend=ordered[:1] + np.uint64(1)) != 0])
    return sets


class Bands:
    """Bands of set sizes and, for pairs whose smaller set is in a band, the number of buckets."""

    def __init__(self, percent: int):
        self.percent, self.begins = percent, [1]

    def band(self, size: int) -> int:
        while self.begins[-1] <= size:
            self.begins.append(self.begins[-1] * 7 // 5 + 1)
        return int(np.searchsorted(self.begins, size, side="right")) - 1

    def differing(self, band: int) -> int:
        """Most shingles that only one of two linked sets holds."""
        small = self.begins[band + 1] - 1
        return (small + small * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def lightest(self, band: int, buckets: int, spare: int) -> int:
        """Fewest hashes that a bucket must hold, so that the smallest sets of the band have few with less."""
        mean = self.begins[band] / buckets
        for least in (3, 2):
            if 1.3 * buckets * sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(least)) <= spare:
                return least
        return 1

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the buckets that a set is joined on, in its own band and those of smaller partners.

        Linked sets agree in spare + 1 buckets. So if both leave out the first ``spare`` of an order that all
        sets share, they still meet. Nearly empty buckets, which agree by chance, come first and are left out
        here, then the most frequent. Returns the hashes, and for each band how many there are, followed by how
        many of the frequent ones may still go.
        """
        size, found, runs = len(shingles), [np.zeros(0, np.uint64)], []
        if not size:
            return found[0], np.zeros(0, np.uint64)
        last = self.band(size)
        for band in range(self.band(max(1, -(-size * self.percent // 100))), last + 1):
            differ = self.differing(band)
            if differ:  # else only equal sets are linked
                spare = differ // SPARE
                n = differ + 1 + spare
                edges = np.searchsorted(shingles, np.arange(n, dtype=np.uint64) * np.uint64(2**64 // n))
                counts = np.diff(edges, append=size)
                value = np.zeros(n, np.uint64)
                full = counts > 0
                value[full] = np.bitwise_xor.reduceat(shingles, edges[full])
                value = mix(value + (np.arange(n) + (band << 40)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                order = np.lexsort((value, counts))
                light = min(spare, int((counts < self.lightest(band, n, spare)).sum()))
                found.append(value[order[light:]])
                runs += [n - light, spare - light]
        return np.concatenate(found), np.array(runs, np.uint64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of word shingles of at least ``percent`` / 100.

    Words are runs between ASCII white space, with A-Z as a-z. Returns one row per input row: the id,
    n_shingles (distinct ones), class_id (smallest id with the same set) and component_id (smallest id it is
    linked to, directly or through others, itself included). A text without words has an empty set and is
    linked with nothing. Ids should be unique: rows that share an id count as linked; a row without an id
    joins the component of its equals only. Other columns are ignored. No link is missed or capped.
    """
    bands = Bands(percent)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.lit(SLOTS)).cast("int").alias("slot"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(words(batch["text"], _WORD), shingle)
            total = [np.bitwise_xor.reduce(s) if len(s) else np.uint64(0) for s in sets]
            spread = [mix(s.copy()).sum(dtype=np.uint64) for s in sets]
            keys, runs = zip(*map(bands.keys, sets))
            columns = [batch["id"], pa.array([len(s) for s in sets], pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (total, spread)), _lists(keys), _lists(runs), _lists([parity(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "d1", "d2", "keys", "runs", "bits"])

    sketched = saved(texts.mapInArrow(sketch, f"id {id_type}, n bigint, d1 bigint, d2 bigint, keys array<bigint>, runs array<bigint>, bits array<bigint>"), "sketches")
    classes = saved(sketched.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("keys", "runs", "bits"))), "classes")
    keyed = classes.where("id is not null")
    shared = keyed.select("id", F.explode("keys").alias("key")).groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("other"), F.count("*").alias("holders"))
    shared = saved(shared.where("leader < other").select("key", "leader", "holders"), "shared-keys")
    known = slot_filter(shared, "key")

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = batch["keys"].flatten().to_numpy(), batch["runs"].flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), batch["keys"].value_lengths().to_numpy())
            run = np.repeat(np.arange(len(runs) // 2), runs[::2])
            kept = known[keys & (SLOTS - 1)]
            rows, run = pa.array(rows[kept]), run[kept]
            yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["d1"].take(rows), pa.array(run), pa.array(runs[1::2][run]), pa.array(keys[kept])], ["id", "d1", "run", "spare", "key"])

    members = keyed.select("id", "d1", "keys", "runs").mapInArrow(filtered, f"id {id_type}, d1 bigint, run bigint, spare bigint, key bigint").join(shared, "key")
    frequent = Window.partitionBy("id", "d1", "run").orderBy(F.desc("holders"), "key")
    members = saved(members.withColumn("place", F.row_number().over(frequent)).where("place > spare").select("id", "key", "leader"), "members")

    def possible(x: str, y: str) -> Column:
        """Whether sizes and parity bits of the sides x and y of a join leave room for a link."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        # Written out place by place, so that Spark compiles it: it runs for every two sets that meet.
        differing = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing * (100 + percent) <= (n + m) * (100 - percent))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are as similar as a link asks for."""
        pairs = saved(pairs.distinct(), "pairs")
        involved = slot_filter(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("h")), "h")

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(involved[batch["slot"].to_numpy()]))
                for part in slices(iter([batch]), "text"):
                    yield pa.RecordBatch.from_arrays([part["id"], _lists(shingle_sets(words(part["text"], _WORD), shingle))], ["id", "shingles"])

        needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        held = saved(texts.mapInArrow(sets, f"id {id_type}, shingles array<bigint>").join(needed, "id", "left_semi"), "sets")
        both = pairs.join(held.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(held.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        both = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("common"))
        return saved(both.where(f"100 * common >= {percent} * (total - common)").select("a", "b"), "linked")

    sides = classes.select("id", "n", "bits")
    led = members.where("id != leader").select("leader", "id").distinct().alias("p")
    led = led.join(sides.alias("x"), F.col("p.leader") == F.col("x.id")).join(sides.alias("y"), (F.col("p.id") == F.col("y.id")) & possible("x", "y"))
    first = linked(led.select(F.col("p.leader").alias("a"), F.col("p.id").alias("b")))
    groups = components(first).withColumnRenamed("node", "id")
    placed = saved(members.where("id != leader").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), "placed")
    # Members of one component need no comparison, so those of a bucket's largest one only meet the others.
    split = placed.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
    split = placed.join(split.where("parts > 1").select("key", F.col("largest.component").alias("largest")), "key").join(sides, "id")
    x, y = split.where("component != largest").alias("x"), split.alias("y")
    apart = (F.col("y.component") == F.col("y.largest")) | (F.col("x.component") < F.col("y.component"))
    near = (F.col("x.key") == F.col("y.key")) & apart & possible("x", "y")
    second = linked(x.join(y, near).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    groups = components(first.union(second)).withColumnRenamed("node", "id")
    labelled = classes.select("d1", "d2", "n", "id").join(groups, "id", "left").select("d1", "d2", "n", F.col("id").alias("class_id"), F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n") == 0, F.col("id"))
    joined = sketched.select("id", "n", "d1", "d2").join(labelled, ["d1", "d2", "n"], "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("class_id", own).alias("class_id"), F.coalesce("component_id", own).alias("component_id"))
