"""Ranked lexical search with the best position algorithm.

Documents are read once for the terms that the queries ask for; what remains is a small table of term counts. Each task
then searches its part of that table in blocks. In a block every term has an impact list, its documents from the
highest impact down. A query reads its lists side by side. Each document met is looked up at once in the
block's forward index, which gives its whole score and its position in all other lists. So a list is known without a gap
up to its best position, often far beyond the last one read, and what stands there bounds the score
of every document not met. The search ends when that bound is strictly below the k-th best score, so that equal scores
are all met and the smaller id wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imoflow.llm.common import SLOTS, saved, slot_filter
from imoflow.llm.words import byte_set, slices, words

_WORD = byte_set("alnum")
# Query terms searched in one pass over the documents: bounds what goes to every worker.
PASS_TERMS = 1 << 18
# Term counts of one block: bounds a task's memory, whatever the size of its part.
BLOCK_COUNTS = 2_000_000
FIRST_DEPTH = 64


def _term_counts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Of each text: its number of terms, and how often it holds each (each wanted) term, in order of hashes."""
    for batch in slices(batches, "text"):
        found = words(batch["text"], _WORD)
        hashes, rows = found.hashes, found.rows
        if wanted is not None:
            kept = wanted[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
            hashes, rows = hashes[kept], rows[kept]
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(new)
        counts = np.diff(first, append=len(hashes))
        ends = pa.array(np.searchsorted(rows[first], np.arange(batch.num_rows + 1)).astype(np.int32))
        terms = pa.ListArray.from_arrays(ends, pa.array(hashes[first].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(found.first)), terms, pa.ListArray.from_arrays(ends, pa.array(counts))], ["id", "n", "terms", "counts"])


class _Block:
    """Impact lists and forward index of some documents, as flat arrays."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, first: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int):
        docs = np.repeat(np.arange(len(lengths)), np.diff(first))
        self.names, self.term = np.unique(terms, return_inverse=True)
        weight = 75 + 25 * lengths * n_docs // n_terms
        self.impact = 1_000_000_000 * counts // (1000 * counts + 12 * weight[docs])
        order = np.lexsort((-self.impact, self.term))
        self.listed, self.list_impact = docs[order], self.impact[order]
        self.edges = np.searchsorted(self.term[order], np.arange(len(self.names) + 1))
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.first = first
        self.met, self.seen = np.zeros(len(lengths), bool), np.zeros(len(order) + 1, bool)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, rank: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k best for weighted terms; ``least`` is a score that other blocks already reach.

        ``rank`` orders documents of equal score.
        """
        at = np.minimum(np.searchsorted(self.names, terms), max(len(self.names) - 1, 0))
        known = self.names[at] == terms if len(self.names) else np.zeros(len(terms), bool)
        at, weights = at[known], weights[known]
        weight = np.zeros(len(self.names), np.int64)
        weight[at] = weights
        begin, end = self.edges[at], self.edges[at + 1]
        best, read, depth = begin.copy(), begin.copy(), FIRST_DEPTH
        top, scores, touched = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        while (read < end).any():
            upto = np.minimum(read + depth, end)
            docs = np.unique(np.concatenate([self.listed[a:b] for a, b in zip(read, upto)]))
            docs = docs[~self.met[docs]]
            self.met[docs] = True
            # Look the new documents up in the forward index: whole scores, and positions in all lists.
            sizes = self.first[docs + 1] - self.first[docs]
            starts = np.cumsum(sizes) - sizes
            own = np.arange(sizes.sum()) + np.repeat(self.first[docs] - starts, sizes)
            self.seen[self.position[own]] = True
            touched.append(docs)
            if len(docs):
                top, scores = np.concatenate([top, docs]), np.concatenate([scores, np.add.reduceat(self.impact[own] * weight[self.term[own]], starts)])
                order = np.lexsort((rank[top], -scores))[:k]
                top, scores = top[order], scores[order]
            read, depth = upto, depth * 2
            for i in range(len(best)):
                while best[i] < end[i] and self.seen[best[i]]:
                    ahead = self.seen[best[i] : min(best[i] + 4096, end[i])]
                    best[i] += len(ahead) if ahead.all() else int(np.argmin(ahead))
            bound = int((np.where(best < end, self.list_impact[np.minimum(best, len(self.listed) - 1)], 0) * weights).sum())
            if bound < max(least, int(scores[-1]) if len(scores) == k else 0) or bound == 0:
                break
        for docs in touched:
            self.met[docs] = False
        self.seen[:] = False
        good = scores > 0
        return top[good], scores[good]


def _search_blocks(queries: pa.Table, k: int, n_docs: int, n_terms: int):
    """A function that searches streamed rows of term counts for all queries and gives the best k of each."""
    query, term = queries["query"].to_numpy(), queries["term"].to_numpy()
    weight = queries["weight"].to_numpy()
    order = np.argsort(query, kind="stable")
    query, term, weight = query[order], term[order], weight[order]
    edges = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1], [True]])) if len(query) else np.zeros(1, np.int64)
    wanted = np.unique(term)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        held: list[pa.RecordBatch] = []

        def finish() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            terms = rows["terms"].combine_chunks()
            first = terms.offsets.to_numpy().astype(np.int64)
            first, values = first - first[0], terms.flatten().to_numpy()
            counts = rows["counts"].combine_chunks().flatten().to_numpy()
            # Terms that only fell on a wanted place of the filter go.
            at = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
            kept = wanted[at] == values
            first = np.concatenate([[0], np.cumsum(kept)])[first]
            block = _Block(values[kept], counts[kept], first, rows["n"].to_numpy(), n_docs, n_terms)
            ids = rows["id"].combine_chunks()
            rank = np.empty(len(ids), np.int64)
            rank[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            for a, b in zip(edges, edges[1:]):
                q = int(query[a])
                known = best.get(q, [])
                docs, scores = block.search(term[a:b], weight[a:b], k, rank, -known[-1][0] if len(known) == k else 0)
                if len(docs):
                    new = [(-int(s), i is None, i) for s, i in zip(scores, ids.take(pa.array(docs)).to_pylist())]
                    best[q] = sorted(known + new, key=lambda x: x[:2] if x[1] else x)[:k]

        size = 0
        for batch in batches:
            for part in ([batch] if batch.num_rows < 4096 else [batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)]):
                held.append(part)
                size += len(part["terms"].flatten())
                if size > BLOCK_COUNTS:
                    finish()
                    size = 0
            kind = batch["id"].type
        if held:
            finish()
        rows = [(q, i, -s) for q, found in best.items() for s, _, i in found]
        if rows:
            q, i, s = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(i, kind), pa.array(s, pa.int64())], ["query", "id", "score"])

    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The k documents that score highest for each query: the query's id, rank from 1, the document's id and score.

    Terms are runs of ASCII letters and digits and non-ASCII characters, with A-Z as a-z. A term weighs
    floor(1000 ln((2N+2)/(2df+1))), N being the documents with a term and df those with this one; its occurrences
    count less the more there are and the longer the document is. Every occurrence of a term in a query counts. Equal scores
    are ordered by id, NULL last. Documents that score 0 are left out. NULL and empty texts have no terms: such documents
    are never found, and such queries find nothing. Queries equal in id and text are answered once; repeated documents
    are found as often as they stand there. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = "n bigint, terms array<bigint>, counts array<bigint>"
    asked = queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text")).distinct()
    asked = saved(asked.withColumn("id", F.monotonically_increasing_id()), "queries")
    terms = asked.select("id", "text").mapInArrow(_term_counts, f"id bigint, {columns}")
    terms = saved(terms.select(F.col("id").alias("query"), F.inline(F.arrays_zip("terms", "counts")).alias("term", "count")), "query-terms")
    wanted = slot_filter(terms, "term")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = saved(texts.mapInArrow(lambda batches: _term_counts(batches, wanted), f"id {id_type}, {columns}"), "term-counts")

    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))) * F.col("count")
    weighted = saved(terms.join(held_by, "term").select("query", "term", weight.cast("long").alias("weight")), "query-weights")
    passes = max(1, -(-weighted.count() // PASS_TERMS))
    found = None
    for i in range(passes):
        some = weighted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toArrow()
        if some.num_rows:
            part = saved(counted.where(F.size("terms") > 0).mapInArrow(_search_blocks(some, k, n_docs, n_terms), f"query bigint, id {id_type}, score bigint"), "found")
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"query bigint, id {id_type}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(asked.select(F.col("id").alias("query"), "name"), "query").select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
