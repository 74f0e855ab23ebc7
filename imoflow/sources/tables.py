"""Reading the input tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imoflow.sources.schemas import INPUTS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
