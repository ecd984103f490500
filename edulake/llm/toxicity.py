"""A toxicity classifier: gradient-boosted trees over dense signals, with isotonic calibration.

A lexicon of words and stems is learned from the labels to cover languages that the supplied insult
list does not. Training signals are computed out of fold: each document uses a lexicon learned
without its own fold, so the trees see the signals as they will appear on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sqrt,
    struct,
)

from edulake.llm.abuse_signals import (
    SIGNALS,
    Lexicon,
    NormalizedWords,
    compute_abuse_signals,
)
from edulake.llm.arrays import Ragged, bounded_slices, make_batched_udf
from edulake.llm.training import training_sample
from edulake.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 12_000
MAX_LEXICON_TERMS = 20_000

# Common English insults.
INSULTS = tuple(
    "asshole bastard bitch cretin dumbass fuck fucker fucking halfwit idiot idiotic idiots imbecile jackass loser"
    " losers moron moronic morons pathetic scum scumbag shithead stupid worthless".split()
)

# The last fold is reserved for calibration; the trees are trained on the others.
_FOLDS = 5
_MIN_STRENGTH = 0.2
_ROWS_PER_TREE_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    listed: Lexicon
    learned: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the ``text`` as a whole is toxic.

        Null or empty text is scored as having no signals. Rows are scored independently.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(0.0))
        listed, learned = self.listed, self.learned
        signals_udf = make_batched_udf(
            lambda texts: _to_list_array(compute_abuse_signals(texts, listed, learned)),
            "array<double>",
        )
        features_df = docs.select(
            struct("*").alias("row"),
            array_to_vector(signals_udf("text")).alias("features"),
        )
        scored_df = self.calibration.transform(_with_vote(self.trees, features_df))
        return scored_df.select(
            col("row").withField("score", col("prediction")).alias("row")
        ).select("row.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    insults: Sequence[str] = INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The lexicon, trees and calibration are fitted on a sample of at most ``max_training_rows`` documents.
    The lexicon is limited to the ``MAX_LEXICON_TERMS`` strongest terms. If there are no labelled
    documents to train the trees on, every text scores 0.
    """
    spark = docs.sparkSession
    insult_lexicon = Lexicon.of_words(insults)
    with scratch_scope(spark):
        sample = materialize(training_sample(docs, labels, max_training_rows, _FOLDS))
        *out_of_fold_lexicons, learned_lexicon = _learn_lexicons(sample)
        df = _training_signals(sample, insult_lexicon, out_of_fold_lexicons)
        # Boosting makes many passes over this small sample, so use few partitions to limit task overhead.
        num_partitions = -(-max_training_rows // _ROWS_PER_TREE_TASK)
        df = materialize(df.repartition(num_partitions).sortWithinPartitions("doc_id"))
        df = df.withColumn("features", array_to_vector("signals"))

        train_df = df.filter(col("fold") < _FOLDS - 1)
        calibration_df = df.filter(col("fold") == _FOLDS - 1)
        if train_df.isEmpty():
            return ToxicityModel(insult_lexicon, learned_lexicon, None, None)
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            maxBins=256,
            stepSize=0.2,
            minInstancesPerNode=4,
            seed=0,
        )
        gbt_model = gbt.fit(train_df).setRawPredictionCol("").setPredictionCol("")

        # Add both endpoints so the calibration curve spans 0 to 1 even if the fold has only one class.
        endpoints = spark.range(2, numPartitions=1).select(
            col("id").cast("double"), "id"
        )
        raw_scores = (
            _with_vote(gbt_model, calibration_df)
            .select("vote", "label")
            .union(endpoints)
        )
        return ToxicityModel(
            insult_lexicon,
            learned_lexicon,
            gbt_model,
            IsotonicRegression(featuresCol="vote").fit(raw_scores),
        )


def _with_vote(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("vote", vector_to_array("probability")[1])


def _to_list_array(signals: np.ndarray) -> pa.Array:
    return Ragged.of_sizes(
        signals.ravel(), np.full(len(signals), len(SIGNALS))
    ).to_lists()


def _training_signals(
    sample: DataFrame, insult_lexicon: Lexicon, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def compute_signals(texts: pa.Array, folds: pa.Array) -> pa.Array:
        signals = np.zeros((len(texts), len(SIGNALS)))
        for fold, lexicon in enumerate(out_of_fold_lexicons):
            row_indices = np.flatnonzero(folds.to_numpy() == fold)
            fold_texts = texts.take(row_indices)
            for chunk in bounded_slices(fold_texts):
                signals[row_indices[chunk]] = compute_abuse_signals(
                    fold_texts[chunk], insult_lexicon, lexicon
                )
        return _to_list_array(signals)

    signals = arrow_udf(compute_signals, "array<double>")("text", "fold")
    return sample.select("doc_id", "label", "fold", signals.alias("signals"))


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon of the full sample.

    A term's strength is how far the lower confidence bound of its toxic rate exceeds the base rate, scaled to 0-1.
    """
    (base_rate,) = sample.agg(
        F.sum(length("text") * col("label")) / (F.sum(length("text")) + 1)
    ).first()

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms = NormalizedWords(texts).counted_terms()
        return terms._replace(values=terms.values.view(np.int64)).to_lists()

    def compute_strength(excluded_fold: int) -> Column:
        is_included = col("fold") != excluded_fold
        lower_bound = _wilson_lower_bound(
            count_if(is_included & (col("label") == 1)),
            greatest(count_if(is_included), lit(1)),
        )
        return (lower_bound - (base_rate or 0)) / (1 - (base_rate or 0))

    top_terms = (
        sample.select(
            "label",
            "fold",
            explode(make_batched_udf(extract_terms, "array<long>")("text")).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(array(*map(compute_strength, range(_FOLDS + 1))).alias("strengths"))
        .filter(array_max("strengths") >= _MIN_STRENGTH)
        .orderBy(array_max("strengths").desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    strengths_by_fold = (
        np.array(top_terms["strengths"].to_pylist()).reshape(-1, _FOLDS + 1).T
    )
    return [
        Lexicon(
            terms[strengths >= _MIN_STRENGTH], strengths[strengths >= _MIN_STRENGTH]
        )
        for strengths in strengths_by_fold
    ]


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval, using z = 3 because many terms are tested."""
    z = 3
    return (
        positives
        + z**2 / 2
        - z * sqrt(positives * (total - positives) / total + z**2 / 4)
    ) / (total + z**2)
