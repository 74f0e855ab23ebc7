"""Mixing sources to target weights, against the sharing rule written out in Python."""

import random
from collections import Counter, defaultdict

import pytest

from imoflow.llm import source_mix


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by source: share by weight, cut at the bound, share what was cut again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        total, given = sum(weight[s] for s in free), left
        left = 0.0
        for s in list(free):
            target[s] += given * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = [(i, " ".join(["wé"] * rnd.randint(1, 30)), rnd.choice(["a", "B", "c", "ü", "z", None, "big", "big"])) for i in range(3000)]
    return out + [(None, "x y", "a"), (1, None, "a"), (2, " \t\n", "empty"), (3, "", "empty"), *[(4, "same text", "c")] * 5]


def test_shares_and_copies(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, copies int").repartition(9)
    got = source_mix.plan_mix(docs).collect()
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter((i, s, len((t or "").split())) for i, t, s in rows)
    sizes, taken = defaultdict(int), Counter()
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
    want = shared_out(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    for s, target in want.items():
        assert taken[s] == pytest.approx(target, rel=0.12, abs=1)
    again = source_mix.plan_mix(docs.repartition(3)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    # The mixed corpus holds exactly those copies.
    mixed = Counter((r["doc_id"], r["text"], r["size"]) for r in source_mix.mix_sources(docs).collect())
    texts = Counter()
    for r in got:
        texts[(r["doc_id"], r["size"])] += r["copies"]
    assert sum(mixed.values()) == sum(texts.values())
    assert {k[2] for k in mixed} == {1}


def test_no_documents_or_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r["target"], r["copies"]) for r in source_mix.plan_mix(docs).collect()] == [(0, 0)] * 2
    assert source_mix.plan_mix(docs.where("false")).count() == source_mix.mix_sources(docs.where("false")).count() == 0
