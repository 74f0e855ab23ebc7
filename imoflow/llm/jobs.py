"""The corpus queries: each takes (spark, folder) and returns a DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.llm import contamination, html_text, jaccard_join, language_model, nearest, packing, quality, ranked_search, repeats, source_mix, token_counts, url_filter
from imoflow.llm.common import tokenizer_file

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 4096."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096, checksum=True)
    return packing.pack(pieces, 4096)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_items, digest = F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", n_items, digest, (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.9 of their three-word shingles."""
    found = jaccard_join.near_duplicates(table(spark, folder, "documents"), shingle=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "class_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by likeness to URLs with a rule."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return quality.resample(table(spark, folder, "documents"), table(spark, folder, "labels"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score(table(spark, folder, "documents"), held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, as plain text."""
    return html_text.extract_text(table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, by weight of its source."""
    mixed = source_mix.plan_mix(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
