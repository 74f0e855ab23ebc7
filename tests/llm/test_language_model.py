"""Language-model scores against the same model with counts kept exactly."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from imoflow.llm import language_model


def level_of(n):
    """What a counting filter with a level for each doubling reads for n."""
    return n if n < 2 else 1.4 * 2 ** int(math.log2(n))


def test_no_gram_is_forgotten(spark):
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = [(i, " ".join(vocabulary[int(4000 * rnd.random() ** 3)] for _ in range(rnd.randint(0, 200)))) for i in range(500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(4)
    tokens = {i: [*t.split(), None] for i, t in rows}
    training = [t for i, t in tokens.items() if i % 5]
    words, pairs = Counter(w for t in training for w in t), Counter(p for t in training for p in zip([None, *t], t))
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    want = {}
    for i, t in tokens.items():
        score = 0
        for a, b in zip([None, *t], t):
            met = words[a] > 0
            score += math.log10((1 - 0.1 * met) * (words[b] + 0.1) / total + 0.1 * met * min(level_of(pairs[a, b]) / max(words[a], 1), 1))
        want[i] = score
    # Segments of 200 tokens and one of all: the filter's size never decides what is known.
    for size in (200, 10**9):
        got = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") % 5 == 0, segment_tokens=size).collect()}
        off = [abs(got[i] - want[i]) / len(tokens[i]) for i in want]
        assert got.keys() == want.keys() and np.mean(off) < 0.01 and max(off) < 0.1
