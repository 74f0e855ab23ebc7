"""Repeated passages of many lengths, planted in texts made up for the test."""

import random

from imoflow.llm import repeats


def test_passages_go_to_their_ends(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefghijklmnoprstuvé") for _ in range(rnd.randint(2, 9)))
    text = lambda size: " ".join(iter(lambda t=[0]: None if t[0] >= size else (w := word(), t.__setitem__(0, t[0] + len(w.encode()) + 1))[0], None))
    rows, planted = [], {}
    for size in (150, 200, 400, 800):
        for _ in range(60):
            passage = text(size)
            for copy in range(2):
                a, b = text(300), text(300)
                if copy:
                    planted[len(rows)] = (size, a, b)
                rows.append((len(rows), f"{a} {passage} {b}", 5))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)).collect()}
    left = {i: " ".join(got[i]["text"].split()) != f"{a} {b}" for i, (_, a, b) in planted.items()}
    missed = [planted[i][0] for i, kept in left.items() if kept]
    # A passage of 150 bytes may hold no whole chunk; longer ones go, but for a chance in a hundred.
    assert missed.count(150) <= 6 and len(missed) - missed.count(150) <= 2
    for i, whole, _ in rows:
        if i not in planted:
            assert got[i]["text"] == whole and not got[i]["removed"]


def test_repeats_within_a_text_keep_one(spark):
    line = "the same line of words comes again and again, over a hundred bytes long, so that it has to go, all but once. "
    rows = [(1, line * 20), (2, "x" + "é漢字" * 3000), (3, None), (4, "")]
    got = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert line.strip()[:100] in got[1] and len(got[1]) < 4 * len(line)
    assert got[2].startswith("xé漢字") and got[3] is None and got[4] == ""
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_id_lose_repeats(spark):
    passage = " ".join(f"word{i} of a passage" for i in range(40))
    rows = [(None, f"first text {passage} end of it"), (None, f"another one {passage} with its end"), (7, f"the third {passage} goes on"), (8, "a text of its own")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4 and sum(passage in r["text"] for r in got) == 1 and sum(len(r["removed"]) for r in got) == 2


def test_texts_without_repeats_stay_where_they_are(spark):
    texts = spark.range(50).selectExpr("id", "id * 7 as version")
    some, others = repeats._those(texts, texts.filter("id < 20").select("version"))
    assert {r["id"] for r in some.collect()} == set(range(20)) and {r["id"] for r in others.collect()} == set(range(20, 50))
    assert "Exchange hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()
