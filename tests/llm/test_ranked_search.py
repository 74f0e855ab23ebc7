"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from imoflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def all_scores(docs, queries, k):
    """The k best of each query, by scoring all documents."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = {}
    for name, text in queries:
        scored = []
        for i, c in counts:
            m = 75 + (25 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        for rank, (score, none, i) in enumerate(sorted(scored)[:k], 1):
            out[(name, rank)] = (None if none else i, -score)
    return out


def test_best_documents_of_each_query(spark):
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choice("abcdeéß1") for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    draw = lambda n: " ".join(vocabulary[int(300 * rnd.random() ** 3)] for _ in range(n))
    docs = [(i, draw(rnd.choice([1, 5, 40, 300]))) for i in range(1500)]
    # Copies that tie around the last place, repeated rows, a hot document and odd texts.
    docs += [(5000 + i, docs[7][1]) for i in range(60)] + [docs[3]] * 3 + [(None, docs[7][1]), (9000, None), (9001, " -- "), (9002, "ÉA a_b-C"), (9003, "w " * 50_000)]
    queries = [(i, draw(rnd.randint(1, 30))) for i in range(25)] + [(100, docs[7][1]), (101, None), (102, "unheard"), (103, "B a B"), (104, "w")]
    corpus = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, term string").repartition(6)
    asked = spark.createDataFrame(queries + [queries[0]], "item_id long, text string")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in ranked_search.search(corpus, asked).collect()}
    assert got == all_scores(docs, queries, 20)
    assert ranked_search.search(corpus.where("false"), asked).count() == ranked_search.search(corpus, asked.where("false")).count() == 0


def test_search_stops_before_the_lists_end():
    # One rare term decides: the common term's long list needn't be read to its end.
    n = 50_000
    counts = np.ones(n + 30, np.int64)
    first = np.concatenate([[0], np.cumsum(np.where(np.arange(n) < 30, 2, 1))])
    names = np.full(n + 30, 7)
    names[1:60:2] = 9
    counts[1:60:2] = 50
    block = ranked_search._Block(names, counts, first, np.arange(1, n + 1), n, n * n // 2)
    met = block.met.copy()

    class Watched(np.ndarray):
        def __setitem__(self, at, value):
            if value:
                met[at] = True
            super().__setitem__(at, value)

    block.met = block.met.view(Watched)
    docs, scores = block.search(np.array([7, 9]), np.array([1, 1000]), 20, np.arange(n), 0)
    assert len(docs) == 20 and (np.diff(scores) <= 0).all() and set(docs) <= set(range(30))
    assert met.sum() < n / 10
