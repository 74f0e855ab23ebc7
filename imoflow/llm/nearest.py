"""Nearest neighbours by cosine with an inverted file and an adaptive scan of dimensions.

Vectors are scaled to length 1, turned by one random rotation and dealt to the lists of their nearest
centres. How many lists a query must search depends on the vectors, so it is measured: a sample of the
queries is compared with all rows, and as many lists are searched as hold nearly all their neighbours.

After a rotation any few columns tell the whole distance within a known error. So each list is scanned by
blocks of columns, and candidates are given up as soon as their distance so far says, at a chosen
confidence, that they can't be among the nearest. Those left are scored on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imoflow.llm.common import saved

# Vectors that the centres are fitted on at most: those with the smallest hashes of their ids.
MOST_FITTED = 20_000
LIST_ROWS = 500  # vectors aimed at per list
MOST_LISTS = 4096
# Queries compared with all rows at most, those with the smallest hashes of their ids, and the share of their
# neighbours that the searched lists must hold: 0.9 with room for the sample's error.
SAMPLED, HELD = 500, 0.95
# Vectors that meet the queries in one task at least, where there are as many, and numbers in them at most.
BLOCK_VECTORS, BLOCK_VALUES = 8192, 1 << 22
# Queries and vectors that are compared in one go.
QUERIES, VECTORS = 256, 1024
COLUMNS = 16
# Standard errors by which a partial distance must be too large.
CONFIDENCE = 2.1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """Centres of n lists by spherical k-means."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def scan(queries: np.ndarray, vectors: list[np.ndarray], bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a rotated query and a row that may be among its k nearest.

    ``vectors`` are column blocks of rotated rows; ``bound`` is the squared distance within which each query
    has k rows already.
    """
    dims, seen = queries.shape[1], 0
    distance = np.zeros((len(queries), len(vectors[0])))
    left = np.ones(distance.shape, bool)

    def allowed() -> np.ndarray:
        return bound * (seen / dims) * (1 + CONFIDENCE / np.sqrt(seen)) ** 2 + 1e-9 if seen < dims else bound + 1e-9

    while seen < dims and 8 * np.count_nonzero(left) > left.size:
        block, own = vectors[seen // COLUMNS], queries[:, seen : seen + COLUMNS]
        distance += (own * own).sum(axis=1)[:, None] + (block * block).sum(axis=1) - 2 * (own @ block.T)
        seen = min(dims, seen + COLUMNS)
        if seen == dims and distance.shape[1] > k:
            bound = np.minimum(bound, np.partition(distance, k - 1, axis=1)[:, k - 1])
        left &= distance <= allowed()[:, None]
    query, row = np.nonzero(left)
    distance = distance[query, row]
    while seen < dims and len(query):  # few are left: go on pair by pair
        distance += ((vectors[seen // COLUMNS][row] - queries[query, seen : seen + COLUMNS]) ** 2).sum(axis=1)
        seen = min(dims, seen + COLUMNS)
        kept = distance <= allowed()[query]
        query, row, distance = query[kept], row[kept], distance[kept]
    return query, row


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, in order; ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return query[order], row[order], score[order]


def lists_needed(dealt: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must search to meet the share HELD of its k nearest rows.

    ``dealt`` holds id, v, is_query and list. Up to SAMPLED queries are compared with every row.
    """
    sample = dealt.where("is_query").orderBy(F.xxhash64("id"), "id").limit(SAMPLED).select("id", "v").toArrow()
    if not len(sample):
        return 1
    queries, ids = _unit(_matrix(sample["v"])), sample["id"].combine_chunks()

    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                part = batch.slice(at, 8192)
                score = queries @ _unit(_matrix(part["v"])).T
                n = min(k + 1, part.num_rows)
                row = np.argpartition(-score, n - 1, axis=1)[:, :n]
                query = np.repeat(np.arange(len(queries)), n)
                columns = [pa.array(query), ids.take(pa.array(query)), part["id"].take(pa.array(row.ravel())), part["list"].take(pa.array(row.ravel())), pa.array(np.take_along_axis(score, row, axis=1).ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "id", "list", "score"])

    id_type = dealt.schema["id"].dataType.simpleString()
    near = dealt.select("id", "v", "list").mapInArrow(compare, f"query bigint, query_id {id_type}, id {id_type}, list int, score double").where("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "list").toArrow()
    if not len(near):
        return 1
    toward = queries @ centres.T
    query, own = near["query"].to_numpy(), near["list"].to_numpy()
    needed = np.sort((toward[query] >= toward[query, own][:, None]).sum(axis=1))
    return int(needed[int(np.ceil(HELD * len(needed))) - 1])


def place_lists(held: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each list: small lists share a block, large ones are split."""
    first, parts = np.zeros(len(held), np.int64), np.maximum(1, -(-held // size))
    at, filled = 0, 0
    for i, n in enumerate(held):
        if filled and filled + n > size:
            at, filled = at + 1, 0
        first[i] = at
        filled += n
        if parts[i] > 1:
            at, filled = at + parts[i], 0
    return first, parts


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, probes: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows, by cosine, of each row that ``is_query`` chooses; a row isn't its own neighbour.

    Searches the ``probes`` lists nearest to each query, or as many more as a sample of the queries needs to
    meet 95% of its true neighbours, and until they hold k others. Returns query_id,
    rank (from 1; ties to the smaller id), the neighbour's id and score, its cosine in double precision.
    Vectors that are NULL or zero, hold a NULL or a non-finite number, or differ in length from most take no
    part. Ids should be unique: rows that share a query's id are not its neighbours. Other columns are
    ignored.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    good = vectors.where(F.col(id_col).isNotNull() & whole).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = good.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    out = f"query_id {id_type}, vec_id {id_type}, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, {id_col} {id_type}, score double")
    dims, total = sizes["size"], sizes["count"]
    good = good.where(F.size("v") == dims)
    sample = _unit(_matrix(good.orderBy(F.xxhash64("id"), "id").limit(MOST_FITTED).select("v").toArrow()["v"]))
    centres = fit_centres(sample, min(MOST_LISTS, max(1, total // LIST_ROWS)))
    rotation = np.linalg.qr(np.random.default_rng(9).standard_normal((dims, dims)))[0]

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((_unit(_matrix(batch["v"])) @ centres.T).argmax(axis=1).astype(np.int32))], ["id", "v", "is_query", "list"])

    dealt = saved(good.mapInArrow(deal, f"id {id_type}, v array<double>, is_query boolean, list int"), "vectors")
    held = np.zeros(len(centres), np.int64)
    for r in dealt.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    probes = max(probes, lists_needed(dealt, centres, k))
    most = max(1, BLOCK_VALUES // dims)
    first, parts = place_lists(held, min(most, max(BLOCK_VECTORS, total // 64)))
    list_of = np.repeat(np.arange(len(held)), parts)
    block_of = np.concatenate([a + np.arange(n) for a, n in zip(first, parts)])

    def route(batches):
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 1024):
                batch = whole_batch.slice(at, 1024)
                order = np.argsort(-(_unit(_matrix(batch["v"])) @ centres.T), axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
                chosen = np.zeros(order.shape, bool)
                np.put_along_axis(chosen, order, np.arange(len(held)) < np.maximum(enough, probes)[:, None], axis=1)
                rows, places = np.nonzero(chosen[:, list_of])
                blocks = block_of[places]
                starts = np.flatnonzero(np.diff(rows * (block_of[-1] + 1) + blocks, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)).astype(np.int32)), pa.array(list_of[places].astype(np.int32)))
                own = pa.array(rows[starts])
                yield pa.RecordBatch.from_arrays([batch["id"].take(own), batch["v"].take(own), lists, pa.array(blocks[starts].astype(np.int32))], ["id", "v", "lists", "block"])

    # A query goes once to each block that holds some of its lists.
    asked = saved(dealt.where("is_query").select("id", "v").mapInArrow(route, f"id {id_type}, v array<double>, lists array<int>, block int"), "queries")
    asking = np.zeros(block_of[-1] + 1, np.int64)
    for r in asked.groupBy("block").count().collect():
        asking[r["block"]] = r["count"]
    groups = np.maximum(1, -(-asking // most))
    of = lambda values, place: F.element_at(F.array(*[F.lit(int(x)) for x in values]), F.col(place) + 1)
    stored = dealt.select("id", "v", "list").withColumn("block", (of(first, "list") + F.pmod(F.xxhash64("id"), of(parts, "list"))).cast("int"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), (of(groups, "block") - 1).cast("long"))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), of(groups, "block")).cast("long"))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        order = pc.sort_indices(stored["id"])
        ids, original, own_list = stored["id"].take(order).combine_chunks(), _matrix(stored["v"].take(order)), stored["list"].take(order).to_numpy()
        found = []
        if len(ids) and len(asked):
            original = _unit(original)
            turned = original @ rotation
            pieces = []
            for own in np.unique(own_list):
                rows = np.flatnonzero(own_list == own)
                for at in range(0, len(rows), VECTORS):
                    some = rows[at : at + VECTORS]
                    pieces.append((own, some, [np.ascontiguousarray(turned[some, i : i + COLUMNS]) for i in range(0, dims, COLUMNS)]))
            for at in range(0, len(asked), QUERIES):
                part = asked.slice(at, QUERIES)
                queries = _unit(_matrix(part["v"]))
                wanted = np.zeros((len(part), len(held)), bool)
                lists = part["lists"].combine_chunks()
                wanted[np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = True
                own_turned, bound = queries @ rotation, np.full(len(part), 5.0)  # no two unit vectors are so far apart
                best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                for own, rows, columns in pieces:
                    asks = np.flatnonzero(wanted[:, own])
                    query, row = scan(own_turned[asks], columns, bound[asks], k + 1)
                    query, row = asks[query], rows[row]
                    new = query, row, (original[row] * queries[query]).sum(axis=1)
                    best = _best(*(np.concatenate(x) for x in zip(best, new)), k + 1)
                    last = np.flatnonzero(np.bincount(best[0], minlength=len(part)) == k + 1)
                    bound[last] = 2 - 2 * best[2][np.searchsorted(best[0], last, side="right") - 1]
                found.append((best[0] + at, *best[1:]))
        query, row, score = (np.concatenate([x[i] for x in found] or [np.zeros(0)]) for i in range(3))
        query_ids, near_ids = asked["id"].take(pa.array(query.astype(np.int64))), ids.take(pa.array(row.astype(np.int64)))
        return pa.table({"query_id": query_ids, "vec_id": near_ids, "score": pa.array(score, pa.float64())})

    keys = ["block", "part"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, out).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
