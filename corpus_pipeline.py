"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables, and returns a DataFrame that
is written as Parquet and read again as the next one's documents. All but the last return the columns of
the documents, extra ones included. Rows without a doc_id are never dropped by a decision on another row; rows that share one
are kept or dropped together. NULL and empty texts hold nothing to reject and pass on; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.llm import contamination, jaccard_join, packing, quality, repeats
from imoflow.llm.common import saved, tokenizer_file


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(saved(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that read like those labelled good and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return _without(docs, quality.resample(docs, spark.read.parquet(f"{folder}/labels.parquet"), good).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group linked by five-word shingles."""
    return _without(docs, jaccard_join.near_duplicates(docs, shingle=5, percent=80).where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop what was nothing else. A column n_chars follows the text."""
    # Other columns travel under numbers, so that none can clash with those of the operator.
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = repeats.remove_repeats(docs.withColumnsRenamed(others), carry=list(others.values())).where("size(removed) = 0 or trim(text) != ''")
    if "n_chars" in others:
        kept, length = F.col(others["n_chars"]), F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn(others["n_chars"], F.when(F.size("removed") > 0, length).otherwise(kept))
    return cut.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, contamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 4096, checksum=True), 4096)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
