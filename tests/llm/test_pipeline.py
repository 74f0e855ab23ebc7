"""The whole pipeline and the layouts of pages; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from imoflow.llm import html_text
from imoflow.session import new_run_folder

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, removed string, col1 string, kept string, id string, component_id int"
RND = random.Random(5)
VOCABULARY = ["".join(RND.choice("abcdefghijklmnoprstuvz") for _ in range(RND.randint(3, 9))) for _ in range(3000)]


def words(n):
    return " ".join(RND.choice(VOCABULARY) for _ in range(n))


def tables(spark, documents):
    folder = new_run_folder(spark, "corpus")
    rows = [(i, text, "en", "web", None if text is None else len(text), "r", "c", None, "x", 1) for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in documents[:20] if i is not None], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_rows_and_clashing_columns(spark):
    passage, question = words(80), words(25)
    clean = [(i, words(120)) for i in range(30)]
    documents = clean + [
        (40, clean[3][1]), (41, clean[4][1] + " more"), (42, words(90) + " " + passage + " " + words(90)), (43, words(90) + " " + passage + " " + words(90)), (44, words(60) + " " + question),
        (45, None), (46, ""), (47, words(9000)), (None, words(50)), (48, "one"),
    ]
    folder = tables(spark, documents)
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert ids == {i for i, _ in documents} - {40, 41, 44}
    length = {i: sum(r.length for r in packed if r.doc_id == i) for i in (42, 43)}
    assert length[43] < 0.8 * length[42]

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString(), name


def test_empty_tables(spark):
    folder = tables(spark, [])
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("menu", [3, 600])
def test_article_without_article_element(menu):
    """Everything that varies beside the longest part stays, however many nodes the template has."""
    links = "".join(f"<span>Link {i}</span>" for i in range(menu))

    def page(i):
        parts = [f"Title {i}", f"Lead {i}", words(200), words(200), f"The end of {i}"]
        html = f'<div class="top">{links}</div><div class="post"><h1>{parts[0]}</h1><p>{parts[1]}</p><div class="body"><p>{parts[2]}</p><p>{parts[3]}</p></div><p>{parts[4]}</p></div>'
        return html, "\n".join(parts)

    pages = [page(i) for i in range(4)]
    wrapper = html_text.induce([html for html, _ in pages])
    if menu == 3:
        assert [html_text.read(html, wrapper) for html, _ in pages] == [text for _, text in pages]
    assert all(html_text.read(html, wrapper).endswith(text) for html, text in pages)
