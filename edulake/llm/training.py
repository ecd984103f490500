"""Holdout split and sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from edulake.llm.arrays import make_batched_udf
from edulake.llm.words import shingle_sets
from edulake.scratch import materialize

_SHINGLE_WORDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the fixed 20% holdout set used to measure accuracy."""
    return crc32(col(id_col).cast("string")) % 5 == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, num_folds: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, returning ``doc_id``, ``text``, ``label`` and ``fold``.

    ``labels`` has ``doc_id`` and ``label``. Only labels 0 and 1 are used, and a document with both
    gets 1. Null text is treated as empty. Documents are deduplicated by label and minimum shingle
    hash, keeping the lowest id. This removes exact and most near duplicates, which could otherwise
    dominate the sample and leak across folds. Texts are not shuffled before they are sampled.
    """
    labelled = materialize(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter on the same hash, with a wide margin, so tasks don't each send ``max_rows`` rows to the final task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(labelled.count(), 1)
    sampled_labels = (
        labelled.filter(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(
            "label",
            make_batched_udf(_min_shingle_hashes, "long")("text").alias("shingle"),
        )
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "label")
        .withColumn("fold", pmod(xxhash64("text"), lit(num_folds)).cast("int"))
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, _SHINGLE_WORDS)
    return pa.array(sets.reduce(np.minimum, sets.values).view(np.int64))
