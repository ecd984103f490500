"""Queries that run each operator on its full table with the production settings.

Every query takes a Spark session and the directory containing the ``documents``, ``labels``, ``pages``,
``embeddings`` and ``conversations`` tables. Large output values are reported as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from edulake.llm.arrays import WIDE_BATCH_BYTES
from edulake.llm.bpe import BpeTokenizer, encode_and_decode
from edulake.llm.chat_format import format_chats
from edulake.llm.hash_forest import find_nearest_neighbours
from edulake.llm.jaccard_join import near_duplicate_groups
from edulake.llm.line_dedup import drop_repeated_lines
from edulake.llm.main_text import extract_main_text
from edulake.llm.packing import chunk_documents, pack_pieces
from edulake.llm.quality import QualityModel, fit_quality_model
from edulake.llm.toxicity import ToxicityModel, fit_toxicity_model
from edulake.llm.training import is_held_out
from edulake.session import TUNING_SETTINGS, get_job_session
from edulake.sources.warehouse import Warehouse

# Minimum scores (inclusive) for classifying a document as good quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Defaults, applied only to settings that the session has not configured.
CORPUS_TUNING = TUNING_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(WIDE_BATCH_BYTES)
}


class Corpus(Warehouse):
    """A directory of corpus tables, with methods to train classifiers on its labels."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(get_job_session(spark, CORPUS_TUNING), source_dir)

    def quality_model(self) -> QualityModel:
        return fit_quality_model(
            self.table("documents"), self._training_labels("quality")
        )

    def toxicity_model(self) -> ToxicityModel:
        return fit_toxicity_model(
            self.table("documents"), self._training_labels("toxic")
        )

    def _training_labels(self, label_col: str) -> DataFrame:
        return (
            self.table("labels")
            .filter(~is_held_out())
            .select("doc_id", col(label_col).alias("label"))
        )


def load_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents, using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return near_duplicate_groups(
        Corpus(spark, source_dir).table("documents"), shingle_words=3, threshold=0.9
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = Corpus(spark, source_dir).table("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format conversations as training text with assistant spans, dropping any that are a prefix of another."""
    return format_chats(Corpus(spark, source_dir).table("conversations"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the digest of its deduplicated text."""
    deduplicated_docs = drop_repeated_lines(
        Corpus(spark, source_dir).table("documents").select("doc_id", "text")
    )
    return deduplicated_docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(Corpus(spark, source_dir).table("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, excluding held-out labels from training."""
    corpus = Corpus(spark, source_dir)
    return _apply_threshold(
        corpus.quality_model().score(
            corpus.table("documents").select("doc_id", "text")
        ),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding held-out labels from training."""
    corpus = Corpus(spark, source_dir)
    return _apply_threshold(
        corpus.toxicity_model().score(
            corpus.table("documents").select("doc_id", "text")
        ),
        TOXICITY_THRESHOLD,
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        Corpus(spark, source_dir).table("documents"), load_tokenizer(tokenizer_dir)
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(
        Corpus(spark, source_dir).table("documents"), load_tokenizer(tokenizer_dir)
    )


def packing_manifest(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Chunk and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = chunk_documents(docs, tokenizer, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _apply_threshold(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
