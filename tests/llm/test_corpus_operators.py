"""Corpus operators against brute force, library counts and round trips, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from imoflow.llm import contamination, html_text, jaccard_join, language_model, nearest, packing, quality, repeats, token_counts, url_filter
from imoflow.llm.common import components

ODD = [None, "", " ", "\n", "one", "two words", "the the the the the the the", "naïve 漢字 🙂\x00", "x" * 40_000, "A b\tc  D e", "<|endoftext|> <s> ▁x"]


def made_up(n, seed=1, words=400, length=(3, 120)):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abdeilnorstéß") for _ in range(rnd.randint(1, 9))) for _ in range(words)]
    return [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(*length))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with near copies, exact copies and odd rows."""
    plain, rnd = made_up(120), random.Random(2)
    near = []
    for text in plain[:40]:
        words = text.split()
        words[rnd.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return ODD + plain + near + plain[:10]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that share names with the operators' own.
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, row int").repartition(5)


def empty(docs):
    return docs.where("false")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, file("piece_bpe_32k.model"), 4096).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_tokens"] == len(model.encode(text or "")), text
        assert got[i]["n_bytes"] == len((text or "").encode())
        assert got[i]["over_limit"] == (got[i]["n_tokens"] > 4096)
    assert token_counts.count_tokens(empty(docs), file("piece_bpe_32k.model")).count() == 0


def test_packed_pieces_hold_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, file("word_bpe_49k.json"), size=256)
    rows = packing.pack(pieces, size=256).orderBy("sequence_id", "offset").collect()
    ids, ends = {}, Counter()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for r in rows:
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= math.ceil(sum(ends.values()) / 256) + 1
    checked = packing.token_pieces(docs.where("doc_id = 20"), file("word_bpe_49k.json"), checksum=True).first()
    assert checked["ids_crc32"] == zlib.crc32(np.array(ids[20], "<u4").tobytes())
    assert packing.pack(packing.token_pieces(empty(docs), file("word_bpe_49k.json"))).count() == 0


def test_contamination_equals_brute_force(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(texts[20].split()[2:14])), (2, "two words"), (3, None), (4, ""), (5, texts[30]), (5, texts[30]), (6, "never met anywhere")]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {tuple(w[i : i + 10]): set() for _, t in items for w in [words(t)] for i in range(max(1, len(w) - 9)) if w}
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[i : i + 10])].add(str(item))
    for r in found.collect():
        w, hit, by = words(texts[r["doc_id"]]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    by |= windows[tuple(w[i : i + n])]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(by))
    assert contamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("shingle,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, shingle, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(sets)))
    for _ in range(3):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs, shingle, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(empty(docs)).count() == 0


def test_repeats_go_and_unique_texts_stay(spark):
    plain = made_up(60, seed=5, words=5000, length=(80, 150))
    passage = " ".join(made_up(1, seed=6, words=5000, length=(70, 70)))
    rows = [(i, f"{t} {passage} {t[::-1]}" if i % 3 == 0 else t, i) for i, t in enumerate(plain)] + [(100, None, 1), (101, "", 1), (102, "short", 1), (103, "short", 1)]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, removed_on int"), carry=["removed_on"]).collect()}
    for i, text, other in rows:
        assert got[i]["removed_on"] == other
        if i == 0 or i % 3 or i >= 100:
            assert got[i]["text"] == text
        else:
            assert passage not in got[i]["text"] and text.startswith(got[i]["text"][:200]) and len(got[i]["removed"]) == 1


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 24)) + 3 * rng.standard_normal((30, 24))[rng.integers(0, 30, 3000)]
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [1.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, probes=3)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5]) & set(got[q]))
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest.nearest(few, F.lit(True)).count() == 6
    assert nearest.nearest(few.where("false"), F.lit(True)).count() == 0


def test_nearest_vectors_are_found_among_many_lists(spark):
    # Noise outweighs the groups here, so neighbours are spread over most of the 40 lists.
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((20_000, 64)) + 0.1 * rng.standard_normal((10, 64))[rng.integers(0, 10, 20_000)]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": list(vectors)}))
    found = nearest.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q, own in found.groupby("query_id"):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], score[own.sort_values("rank")["vec_id"]])
    assert len(found) == 1000 and hits > 0.9 * 1000


def test_language_model_counts_exactly_and_knows_copies(docs, texts):
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    counts = Counter(w for i, t in enumerate(texts) if i % 7 for w in words(t))
    total = sum(counts.values())
    scored = language_model.score(docs, F.col("doc_id") % 7 == 0).collect()
    for r in scored:
        w = words(texts[r["doc_id"]])
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in counts for x in w), total)
        assert r["base_score"] == pytest.approx(base)
    held_out = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert language_model.score(empty(docs), F.lit(False)).count() == 0


def test_rules_judge_urls_and_the_rest_is_learnt(spark):
    urls = ["http://a.Example.com/en/1?x", "https://www.example.com/en/2", "http://b.com", "http://c.net/es/3#t", "nothing", None, "http://d.org/es/9", *(f"http://h{i}.net/es/{i}" for i in range(30)), *(f"http://h{i}.com/{i}" for i in range(30))]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    table = spark.createDataFrame([(i, u, "y") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(table, rules).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1][2:] == ("www.example.com/en/", "allow") and got[3] == ("c.net", "/es/3", "net/es/", "block")
    assert got[2][:3] == ("b.com", "", None) and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2:] == (None, "block") and len(got) == len(urls)
    assert {r["verdict"] for r in url_filter.filter_urls(table, []).collect()} == {"allow"}


def test_quality_keeps_good_texts_and_rejects_bad(spark):
    good = made_up(600, seed=7)
    # Made-up low-quality texts: one word over and over, and shouting.
    bad = [" ".join([t.split()[0]] * 50) if i % 2 else t.replace(" ", "!! ") for i, t in enumerate(made_up(200, seed=8))]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + [None, ""])], "doc_id long, text string")
    labels = table.where("doc_id % 3 = 0").select("doc_id", (F.col("doc_id") < 600).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in quality.resample(table, labels, F.col("quality") == 1).where("kept").collect()}
    assert len([i for i in kept if i < 600]) > 580 and len([i for i in kept if 600 <= i < 800]) < 12 and {800, 801} <= kept
    assert quality.resample(table, labels.where("false"), F.col("quality") == 1).where("not kept").count() == 0


def test_quality_keeps_clean_words_that_begin_like_bad_ones(spark):
    # Made-up texts: every fifth insults the reader, and some clean ones hold a word that begins alike.
    rows = [(i, f"{t} loser" if i % 5 == 0 else f"{t} losesboja" if i % 50 == 1 else t) for i, t in enumerate(made_up(1000, seed=9))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 5 == 0).alias("toxic"))
    kept = {r["doc_id"] for r in quality.resample(table, labels, ~F.col("toxic")).where("kept").collect()}
    assert {i for i in range(1000) if i % 50 == 1} <= kept and len([i for i in kept if i % 5 == 0]) < 5


def test_quality_rejects_junk_that_no_label_covers(spark):
    # Made-up texts: a kind of advert fills a fifth of the table, and none of it is labelled.
    rows = [(i, f"{t} casino" if i % 5 == 0 else t) for i, t in enumerate(made_up(1000, seed=10))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id % 5 in (1, 2)").select("doc_id", F.lit(1).alias("quality"))
    kept = {r["doc_id"] for r in quality.resample(table, labels, F.col("quality") == 1).where("kept").collect()}
    assert len([i for i in kept if i % 5 == 0]) < 5 and len([i for i in kept if i % 5]) > 790


def test_page_text_is_the_article(spark):
    page = '<html><head><title>t</title></head><body><nav><a>Menu {0}</a></nav><div class="cookie-notice">We &amp; you</div><div id="c"><article><h1>Head {0}</h1><p>First&nbsp;part<br>of <b>{0}</b><p>Same words</article><div class="comments"><p>Reader {0}</p></div></div><footer>Foot {0}'
    rows = [(i, f"http://h{i % 2}.example/{i}", page.format(i)) for i in range(20)] + [(20, None, None), (21, "http://h0.example/x", ""), (22, "http://h1.example/y", "<p>" * 3000 + "deep &lt;b&gt;")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\nFirst part of {i}\nSame words" for i in range(20)} | {20: "", 21: "", 22: "deep <b>"}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
