"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.operators.identity import components
from imoflow.session import saved


# Places in a filter of hashes: 4 MB a worker, whatever the number of hashes.
SLOTS = 1 << 22


def slot_filter(df: DataFrame, column: str) -> np.ndarray:
    """Which of SLOTS places the column's 64-bit hashes fall on.

    Its size is fixed, so it can go to every worker and spare the shuffle most values that match nothing.
    What passes must still be joined: the fuller the filter, the more passes.
    """
    places = df.select(F.pmod(column, F.lit(SLOTS)).cast("int").alias("place")).distinct().toArrow()["place"]
    there = np.zeros(SLOTS, bool)
    there[places.to_numpy()] = True
    return there


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
