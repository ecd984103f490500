"""Pipeline that turns raw documents into packed training sequences.

Low-quality and toxic documents are filtered out first, so that later stages do not process them
and deduplication cannot select them as the retained copy. Line deduplication runs before
near-duplicate removal, so that shared boilerplate does not make distinct documents look similar.
Each stage takes a session, the previous stage's output and the directory of corpus tables.

Every stage reads full texts, ignores extra columns and returns an empty DataFrame for empty input.
Duplicate rows are either all kept or all dropped. Rows with a null id pass through both
deduplication stages unchanged and are not packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from edulake.llm.jaccard_join import drop_near_duplicates
from edulake.llm.line_dedup import drop_repeated_lines
from edulake.llm.queries import (
    CORPUS_TUNING,
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    Corpus,
    load_tokenizer,
    packing_manifest,
)
from edulake.scratch import materialize
from edulake.session import bind_to_job_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Select the document columns and apply session settings that keep batches of long texts small."""
    return bind_to_job_session(docs.select(DOCUMENT_COLUMNS), CORPUS_TUNING)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is scored as an empty string."""
    scored_df = Corpus(spark, sf_dir).quality_model().score(_prepare_documents(docs))
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null text is scored as an empty string."""
    scored_df = Corpus(spark, sf_dir).toxicity_model().score(_prepare_documents(docs))
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in five or more documents and recompute ``n_chars``.

    Documents that contain only such lines are dropped. Null text is kept as an empty string.
    """
    deduplicated_df = drop_repeated_lines(_prepare_documents(docs)).filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with blank text are always kept.
    """
    return drop_near_duplicates(
        _prepare_documents(docs), shingle_words=5, threshold=0.8
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Map each document chunk to its position in the training sequences. Null text yields only the end token."""
    return packing_manifest(_prepare_documents(docs), load_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet on shared storage."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(corpus.spark, docs, sf_dir))
    return docs
